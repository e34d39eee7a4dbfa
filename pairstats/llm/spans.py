"""Column expressions that locate and replace regex matches entirely in the JVM.

Offsets are zero-based, end-exclusive and measured in code points. Cost scales with the sum of text
length and match count rather than their product.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    call_function,
    concat,
    get,
    greatest,
    ifnull,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

_MARKER = "\x00"
_BLOCK_SIZE = 1024


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return transform(F.array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride at each step (Hillis-Steele)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda value, i: combine(value, ifnull(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(array))) - 1), array, scan_step
        )

    return _let(values, scan)


def find_regex_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Find the leftmost non-overlapping matches of a Java regex.

    The pattern must not match control characters. Each match has a ``start``, ``end`` and
    ``value``, plus up to ``context_chars`` characters ``before`` and ``after`` it, stopping at
    adjacent matches.
    """
    delimited = regexp_replace(
        replace(text, lit(_MARKER), lit("\x01")), pattern, f"{_MARKER}$0{_MARKER}"
    )

    def build_matches(parts: Column, ends: Column) -> Column:
        match_indices = F.filter(
            sequence(lit(0), size(parts) - 1), lambda i: i % 2 == 1
        )
        return transform(
            match_indices,
            lambda i: struct(
                ends[i - 1].alias("start"),
                ends[i].alias("end"),
                parts[i].alias("value"),
                right(parts[i - 1], lit(context_chars)).alias("before"),
                left(parts[i + 1], lit(context_chars)).alias("after"),
            ),
        )

    def compute_end_offsets(parts: Column) -> Column:
        return _prefix_scan(
            transform(parts, lambda part: length(part)), lambda a, b: a + b
        )

    return _let(
        split(delimited, _MARKER),
        lambda parts: _let(
            compute_end_offsets(parts), lambda ends: build_matches(parts, ends)
        ),
    )


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``<KIND>``. Overlapping spans merge into one label."""
    sorted_spans = sort_array(
        transform(
            spans,
            lambda span: struct(
                span.start.alias("start"),
                (-span.end).alias("negated_end"),
                span.kind.alias("kind"),
            ),
        )
    )
    # Indexing by code point scans from the start of the string, so split the text into blocks.
    redaction_state = _let(
        sorted_spans,
        lambda array: struct(
            array.alias("spans"),
            _prefix_scan(
                transform(array, lambda span: -span.negated_end), greatest
            ).alias("reach"),
            regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}+"), 0).alias(
                "blocks"
            ),
        ),
    )

    def apply_redactions(state: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                (position / _BLOCK_SIZE).cast("int") for position in (start, end)
            )
            blocks = array_join(F.slice(state.blocks, first + 1, last - first + 1), "")
            return blocks.substr(start % _BLOCK_SIZE + 1, end - start)

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = ifnull(get(state.reach, i - 1), lit(0))
            label = concat(lit("<"), upper(span.kind), lit(">"))
            return when(
                span.start >= prev_end, concat(slice_text(prev_end, span.start), label)
            )

        head = array_join(transform(state.spans, render_segment), "")
        return concat(head, slice_text(array_max(state.reach), length(text)))

    return when(size(spans) > 0, _let(redaction_state, apply_redactions)).otherwise(
        text
    )
