"""Detect credentials by regex pattern and by the names that literals are assigned to."""

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat, lit, struct, transform, when

from pairstats.llm.arrays import to_list
from pairstats.llm.assignments import (
    QUOTED,
    REFERENCE,
    parse_assignments,
    may_contain_assignment,
)
from pairstats.llm.documents import (
    SPANS_SCHEMA,
    map_texts,
    pack_row,
    read_input,
    redact_spans,
    build_span_report,
)
from pairstats.llm.spans import find_regex_matches

# Patterns that indicate a secret in any context, each with the minimum length of its last group.
BASE_KINDS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
LITERAL_KIND = "literal"

# Patterns for the JVM path, which has no lexer: the base kinds with their minimum lengths, plus
# quoted non-placeholder values assigned directly to a sensitive name.
_ASSIGNMENT_PATTERNS = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]{6,}+""",
    r"""(?i)(?:pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|private|secret)[_-]?key)"""
    r"""["']? *+[:=] *+(?:"[^"\x00-\x1F<${]{6,}+"|'[^'\x00-\x1F<${]{6,}+')""",
)
_STANDALONE_PATTERNS = (r"AKIA[A-Z0-9]{16,}+", r"(?<![0-9a-f])[0-9a-f]{24,}+")

# Confidence that a word in a name, or two adjacent words concatenated, indicates a secret.
_SENSITIVE_WORDS = {
    **dict.fromkeys(("password", "passwd", "passphrase", "secret"), 1.0),
    **dict.fromkeys(
        ("apikey", "accesskey", "privatekey", "signingkey", "encryptionkey"), 1.0
    ),
    **dict.fromkeys(("token", "credential", "credentials", "pwd"), 0.9),
    **dict.fromkeys(("pass", "auth", "authorization", "bearer"), 0.8),
    "key": 0.5,
}
# Names with these suffixes hold metadata about a secret rather than the secret itself.
_DESCRIPTIVE_SUFFIXES = frozenset(
    "count dir env error field file header hint id label length message name path policy prompt "
    "size type uri url".split()
)
_PLACEHOLDER = re.compile(
    r"<.*>|\{\{.*\}\}|%\(\w+\)s|[x*.]+|(?:your|example|dummy)[ _-].*"
    r"|change[_-]?me|placeholder|redacted|example|undefined",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MIN_LENGTH = 6
_HIGH_ENTROPY_BITS = 64

_RESULT_TYPE = pa.struct(
    {
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        )
    }
)


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a variable or setting with this name is to hold a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _DESCRIPTIVE_SUFFIXES or "public" in words:
        return 0.0
    bigrams = map(str.__add__, words, words[1:])
    return max(_SENSITIVE_WORDS.get(word, 0.0) for word in (*words, *bigrams))


def _entropy_bits(literal: str) -> float:
    return sum(n * math.log2(len(literal) / n) for n in Counter(literal).values())


@dataclass
class _Constant:
    """The constant-folded value of an assignment: its literals and the constants it references."""

    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["_Constant"] = field(default_factory=list)
    length: float = 0.0
    bits: float = 0.0
    score: float = 0.0


def _find_sensitive_literals(text: str, threshold: float) -> list[tuple[int, int]]:
    """Find sensitive literals by folding constants forward, then propagating scores backward."""
    constants, by_name = [], {}
    for name, terms in parse_assignments(text):
        constant = _Constant()
        for kind, start, end in terms:
            term = text[start:end]
            if kind != QUOTED and (source := by_name.get(term)):
                constant.sources.append(source)
                constant.length += source.length
                constant.bits += source.bits
            elif kind == REFERENCE or _PLACEHOLDER.fullmatch(term):
                continue
            # Only digits or symbols distinguish an unquoted literal from prose or an unknown name.
            elif kind == QUOTED or re.search(r"[0-9!#$%*+/=@^~]", term):
                constant.literals.append((start, end))
                constant.length += len(term)
                constant.bits += _entropy_bits(term)
        if constant.length >= _MIN_LENGTH:
            constant.score = (
                score_name_sensitivity(name)
                * (1 + min(constant.bits / _HIGH_ENTROPY_BITS, 1))
                / 2
            )
        constants.append(constant)
        by_name[name] = constant

    for constant in reversed(constants):
        for source in constant.sources:
            source.score = max(source.score, constant.score)
    return [
        span
        for candidate in constants
        if candidate.score >= threshold
        for span in candidate.literals
    ]


def find_secrets_in_text(
    text: str, threshold: float = 0.5
) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` per secret, sorted by start, then by kind declaration order."""
    may_have_assignment = may_contain_assignment(text)
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in BASE_KINDS.items()
        if may_have_assignment or kind != "assign"
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    if may_have_assignment:
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        literals = sorted(set(_find_sensitive_literals(text, threshold)))
        spans += [
            (LITERAL_KIND, start, end)
            for start, end in literals
            if 0 in covered[start:end]
        ]
    return sorted(spans, key=lambda span: span[1])


def find_secrets(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a ``spans`` column locating each text's secrets, as end-exclusive code point offsets.

    Matches of :data:`BASE_KINDS` are always reported. A ``literal`` span is added for any other
    literal assigned to a sensitive name, directly or through other names, that scores at least
    ``threshold``. The score is :func:`score_name_sensitivity` of the name, reduced by up to half
    for low-entropy values.

    Null and empty texts have no spans. Rows are scanned independently, without a shuffle, so
    duplicate rows and null ids need no special handling. Texts are never truncated, empty input
    gives empty output, and existing columns with an output column's name are overwritten.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [(find_secrets_in_text(text, threshold),) for text in to_list(texts)],
            _RESULT_TYPE,
        )

    return map_texts(
        docs, lambda batches: map(scan_batch, batches), f"spans {SPANS_SCHEMA}"
    )


def redact_secrets(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace every span detected by :func:`find_secrets` with ``<SECRET>``.

    All rows and columns are preserved. Rows without findings, including null texts, are unchanged.
    In redacted rows, ``n_chars`` is updated if present. Texts are never truncated, duplicate rows
    are redacted identically, and empty input gives empty output.
    """
    scanned = find_secrets(docs.select(pack_row(docs), "text"), threshold)
    secrets = transform("spans", lambda span: span.withField("kind", lit("secret")))
    return redact_spans(scanned.withColumn("spans", secrets)).select("row.*")


def _matches_pattern(text: Column, pattern: str) -> Column:
    prefilter = (
        text.contains("=") | text.contains(":")
        if pattern in _ASSIGNMENT_PATTERNS
        else lit(True)
    )
    return prefilter & text.rlike(pattern)


def has_secret_pattern(text: Column) -> Column:
    """Return whether :func:`find_secret_pattern_spans` would find any span."""
    return reduce(
        or_,
        (
            _matches_pattern(text, pattern)
            for pattern in _ASSIGNMENT_PATTERNS + _STANDALONE_PATTERNS
        ),
    )


def find_secret_pattern_spans(text: Column) -> Column:
    """Return the spans of secrets detectable by regex alone, without a Python UDF.

    This covers all base kinds, but not literals assigned indirectly through other names.
    """

    def find_spans(pattern: str) -> Column:
        matches = find_regex_matches(text, pattern)
        spans = transform(
            matches, lambda match: struct(lit("secret"), match.start, match.end)
        )
        return when(
            _matches_pattern(text, pattern), spans.cast(SPANS_SCHEMA)
        ).otherwise(array().cast(SPANS_SCHEMA))

    return concat(*map(find_spans, _ASSIGNMENT_PATTERNS + _STANDALONE_PATTERNS))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of passwords, tokens and keys in each document."""
    docs = read_input(spark, data_dir).select("doc_id", "text")
    return build_span_report(find_secrets(docs), list(BASE_KINDS))
