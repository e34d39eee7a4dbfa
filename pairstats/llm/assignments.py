"""A fault-tolerant lexer for assignments in source code and configuration files.

Supports the forms common to most languages: ``name = value``, ``:=``, ``+=``, ``=>`` and
``name: value`` with plain, quoted, subscripted or annotated names, command-line flags, ``#define``
and ``ENV`` lines, ``<name>value</name>``, calls such as ``setName(value)`` and
``put("name", value)``, and records with a ``name`` and a ``value`` field. A value is a sequence of
literals and identifiers, either adjacent or concatenated with ``+``, ``.`` or ``||``. It may also
be a string on the next line, a YAML block scalar or a tuple element. Any of these forms may appear
escaped inside another string.

Lexing runs in linear time, even on truncated text or text with many unbalanced quotes.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

_ASSIGNMENT_HEAD_RE = re.compile(
    r"""
      <(?P<tag>[A-Za-z_][\w.-]*+)>(?P<content>[^<\n]++)</(?P=tag)>
    | (?<![^\n])(?:\#define|ENV)[ \t]++(?P<declared>[A-Za-z_]\w*+)[ \t]++
    | \b(?i:(?:add|put|set)\w*+|define|getenv|getproperty|(?<=environ\.)get)
      \(\s*+["'](?P<key>[A-Za-z_][\w.-]*+)["']\s*+,\s*+
    | \b(?:[Ss]et|[Ww]ith)(?P<property>[A-Z_]\w*+)\(\s*+(?!\w++[ \t]*+[=:])
    | (?<![^\n])[ \t]*+(?:(?:const|let|local|var)[ \t]++)?[(\[]?
      (?P<names>[A-Za-z_][\w.]*+(?:,[ \t]*+[A-Za-z_][\w.]*+)++)[)\]]?[ \t]*+:?=(?![=>])[ \t]*+[(\[]?
    | (?<![\w.-])-{0,2}(?P<name>[A-Za-z_][\w.-]*+)(?:\\*+["'])?\]?
      (?:[ \t]*+:[ \t]*+&?[A-Za-z][A-Za-z_.\[\]]*+(?=[ \t]++=))?
      [ \t]*+(?P<operator>:=|=>|\+=|=(?!=)|:(?!//|:))[ \t]*+(?:\(\s*+)?
    """,
    re.VERBOSE | re.ASCII,
)
_OPENING_QUOTE_PATTERN = (
    r"""(?P<prefix>[bfru]{0,2})(?P<quote>"{3}|'{3}|`|(?:\\{7}|\\{3}|\\)?["'])"""
)
_STRING_START_RE = re.compile(_OPENING_QUOTE_PATTERN)
_NEXT_LINE_STRING_RE = re.compile(rf"(?:\s|\\[nrt])++{_OPENING_QUOTE_PATTERN}")
_UNQUOTED_VALUE_RE = re.compile(
    r"""
      \$\{?(?P<variable>[A-Za-z_]\w*+)\}?
    | (?P<word>[^\s"'`,;()\[\]{}<>&$\#][^\s"'`,;()\[\]{}<>&]*+)(?P<call>[(\[])?
    """,
    re.VERBOSE | re.ASCII,
)
_BLOCK_HEADER_RE = re.compile(r"[|>][1-9+-]{0,2}[ \t]*+\r?\n(?P<indent> ++)(?=\S)")
_BLOCK_BODY_RE = re.compile(
    r"( ++)(?P<body>[^\r\n]*+(?:(?:[ \t\r]*+\n)++\1[^\r\n]++)*+)"
)
_COMMA_RE = re.compile(r"[ \t]*+,[ \t]*+")
_COLON_RE = re.compile(r"[ \t]*+:")
_CONCAT_RE = re.compile(r"""[ \t]*+(?:\+|\.|\|\|)\s*+|[ \t]*+(?=["'])|(?=\$)""")
_INTERPOLATION_RE = re.compile(r"\$\{([A-Za-z_][\w.]*+)\}|\$([A-Z_][A-Z0-9_]++)\b")
_FORMAT_FIELD_RE = re.compile(r"\{([A-Za-z_][\w.]*+)\}")

_NAME_CHARACTERS = f"{ascii_letters}{digits}_"

QUOTED = "quoted"
REFERENCE = "reference"
WORD = "word"


class Term(NamedTuple):
    """The span of one term of a value. A ``WORD`` is an identifier or an unquoted literal."""

    kind: str
    start: int
    end: int


class Assignment(NamedTuple):
    """An assignment target and the terms that make up its value."""

    name: str
    terms: list[Term]


def _compile_string_body_pattern(quote: str) -> re.Pattern:
    """Compile a pattern matching the longest possible string body after the opening quote."""
    if quote.startswith("\\"):
        return re.compile(rf"(?:(?!{re.escape(quote)})\\*+.)*+")
    excluded_chars = r"\\" if len(quote) == 3 else r"\\\n"
    return re.compile(rf"(?:\\.|(?!{quote})[^{excluded_chars}])*+")


class _Lexer:
    """Lexer over a span of text that caches scan results to avoid expensive rescans."""

    def __init__(self, text: str, end: int):
        self.text, self.end = text, end
        self.unclosed_until: dict[str, int] = {}
        self.block_end = 0
        self.escaped_strings: set[tuple[int, int]] = set()

    def match(self, pattern: re.Pattern, position: int) -> re.Match | None:
        return pattern.match(self.text, position, self.end)

    def string(self, opening: re.Match | None) -> tuple[list[Term], int] | None:
        """Parse a terminated string into its literal and interpolated terms and its end offset."""
        if not opening or opening.end() <= self.unclosed_until.get(
            quote := opening["quote"], 0
        ):
            return None
        start, end = self.match(
            _compile_string_body_pattern(quote), opening.end()
        ).span()
        if not self.text.startswith(quote, end, self.end):
            # Every matching quote in this span was escaped, so a string starting at any of them
            # would also stop here, unterminated.
            self.unclosed_until[quote] = end
            return None
        if self.text.find('\\"', start, end) >= 0:
            self.escaped_strings.add((start, end))
        terms = []
        field_re = _FORMAT_FIELD_RE if "f" in opening["prefix"] else _INTERPOLATION_RE
        for field in field_re.finditer(self.text, start, end):
            terms.append(Term(QUOTED, start, field.start()))
            terms.append(Term(REFERENCE, *field.span(field.lastindex)))
            start = field.end()
        terms.append(Term(QUOTED, start, end))
        return [term for term in terms if term.start < term.end], end + len(quote)

    def value(self, position: int) -> tuple[list[Term], int]:
        """Parse the value at ``position``, returning its terms and the offset to resume from.

        A function call terminates the value and may itself be parsed as the next statement.
        """
        terms, end = [], position
        while True:
            if string := self.string(self.match(_STRING_START_RE, position)):
                string_terms, end = string
                terms += string_terms
            elif not (unquoted := self.match(_UNQUOTED_VALUE_RE, position)):
                return terms, end
            elif unquoted["call"]:
                return terms, unquoted.start() + len(
                    unquoted["word"].rstrip(_NAME_CHARACTERS)
                )
            else:
                terms.append(
                    Term(
                        WORD if unquoted["word"] else REFERENCE,
                        *unquoted.span(unquoted.lastgroup),
                    )
                )
                end = unquoted.end()
            if not (concat_op := self.match(_CONCAT_RE, end)):
                return terms, end
            position = concat_op.end()

    def value_below(self, head: re.Match) -> tuple[list[Term], int] | None:
        """Parse a string on the next line (unless it is a key) or a YAML block scalar.

        Lexing resumes at the start of a block, so its lines are also scanned for assignments.
        """
        if string := self.string(self.match(_NEXT_LINE_STRING_RE, head.end())):
            return None if self.match(_COLON_RE, string[1]) else string
        if head.end() >= self.block_end and (
            block_header := self.match(_BLOCK_HEADER_RE, head.end())
        ):
            key_column = head.start() - self.text.rfind("\n", 0, head.start()) - 1
            if len(block_header["indent"]) > key_column:
                start, self.block_end = self.match(
                    _BLOCK_BODY_RE, block_header.start("indent")
                ).span("body")
                return [Term(QUOTED, start, self.block_end)], block_header.start(
                    "indent"
                )
        return None

    def tuple_of(self, head: re.Match) -> tuple[list[Assignment], int]:
        """Parse a tuple assignment, pairing each name with its value.

        With fewer values than names, treat the names as call arguments and assign only the last.
        """
        names, values = _COMMA_RE.split(head["names"]), [self.value(head.end())]
        while len(values) < len(names) and (
            comma := self.match(_COMMA_RE, values[-1][1])
        ):
            if self.match(_ASSIGNMENT_HEAD_RE, comma.end()):
                break
            values.append(self.value(comma.end()))
        if len(values) < len(names):
            names, values = names[-1:], values[:1]
        return [
            Assignment(name, terms) for name, (terms, _) in zip(names, values)
        ], values[-1][1]

    def statements(self, position: int) -> Iterator[Assignment]:
        """Yield assignments from ``position`` on, then those inside strings with escaped quotes."""
        while head := _ASSIGNMENT_HEAD_RE.search(self.text, position, self.end):
            if head["tag"]:
                position = head.end()
                yield Assignment(head["tag"], [Term(QUOTED, *head.span("content"))])
            elif head["names"]:
                assignments, position = self.tuple_of(head)
                yield from assignments
            else:
                terms, position = self.value_below(head) or self.value(head.end())
                if head["operator"] == "+=":
                    terms.insert(0, Term(REFERENCE, *head.span("name")))
                name = (
                    head["name"] or head["declared"] or head["key"] or head["property"]
                )
                yield Assignment(name, terms)
        for start, end in sorted(self.escaped_strings):
            yield from _Lexer(self.text, end).statements(start)


def may_contain_assignment(text: str) -> bool:
    """Check cheaply for assignment syntax, so that plain prose can skip the lexer."""
    return any(marker in text for marker in ("=", ":", "(", "</", "#define", "ENV"))


def parse_assignments(text: str) -> list[Assignment]:
    """Return all assignments in the text. ``a += b`` is parsed as ``a = a + b``.

    A ``name`` or ``key`` field directly followed by a ``value`` field is parsed as one assignment.
    """
    assignments, key_term = [], None
    for name, terms in _Lexer(text, len(text)).statements(0):
        if key_term and name.lower() == "value":
            assignments[-1] = Assignment(text[key_term.start : key_term.end], terms)
        else:
            assignments.append(Assignment(name, terms))
        key_term = (
            terms[0] if name.lower() in ("name", "key") and len(terms) == 1 else None
        )
    return assignments
