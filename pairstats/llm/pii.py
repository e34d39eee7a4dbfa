"""PII detection with regular expressions and bootstrapped context patterns.

Addresses and numbers in a known format are the seeds, and the words around each candidate
identifier are its context patterns. Patterns and values form a bipartite graph through which
confidence propagates from the seeds (Agichtein and Gravano 2000): a pattern is scored by its known
values, and a high-confidence pattern labels its remaining values as identifiers. Everything runs
as DataFrame operations in the JVM.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    col,
    concat,
    explode,
    forall,
    ifnull,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
)

from pairstats.llm.documents import (
    SPANS_SCHEMA,
    read_input,
    redact_spans,
    build_span_report,
    text_key,
    sanitized_text,
)
from pairstats.llm.findings import add_text_keys, split_by_findings, join_findings
from pairstats.llm.secret_scan import has_secret_pattern, find_secret_pattern_spans
from pairstats.llm.spans import find_regex_matches
from pairstats.operators.columns import aggregate
from pairstats.operators.skew import lookup_join
from pairstats.sources.scratch import materialize_and_clean_up, materialize

DISCOVERED_KIND = "identifier"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(13, 19) & call_function(
        "luhn_check", _extract_digits(value)
    )


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: ifnull(octet.try_cast("int") <= 255, lit(False)),
    )


# The regex and match validator for each kind of PII. The lookbehinds and possessive quantifiers do
# not affect the matches; they prevent quadratic backtracking and stack overflows on long runs.
BASE_KINDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}

# Candidate identifiers: grouped digits, or a word containing a digit, @ or _.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9@_])(?:"
    r"[+(]?[0-9](?:(?:[\x20.-]|\x20?\(|\)[\x20-]?)?[0-9])++(?![.:+-]?[\p{L}0-9@_])"
    r"|(?<![\p{L}0-9@_][.+-])(?=(?:\p{L}++[.+-]?)*+[0-9@_])"
    r"[\p{L}0-9@_]++(?:[.:+-][\p{L}0-9@_]++)*+)"
)
_MIN_LENGTH = 6
# Exclude dates, year ranges, times, decimals and version numbers, which are not identifiers.
_NON_IDENTIFIER_PATTERN = (
    r"^(?:\d{4}-\d\d-\d\d(?:[T ].*)?|(?:19|20)\d\d-(?:19|20)\d\d|\d\d?:\d\d:\d\d"
    r"|\d++\.\d++|v?\d\d?(?:\.\d++){2,}+)$"
)

# A context pattern is the one or two words before or after a value, including punctuation.
_LEFT_CONTEXT_PATTERNS = (r"\p{L}++\P{L}*+\z", r"\p{L}++\P{L}++\p{L}++\P{L}*+\z")
_RIGHT_CONTEXT_PATTERNS = (r"^\P{L}*+\p{L}++", r"^\P{L}*+\p{L}++\P{L}++\p{L}++")
_CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for bootstrapping identifiers from context patterns.

    A pattern needs at least ``min_support`` known values and a confidence of ``threshold``.
    Confidence is multiplied by ``decay`` for each hop from the seeds to limit semantic drift.
    """

    threshold: float = 0.7
    min_support: int = 3
    decay: float = 0.9


def _find_base_spans(text: Column) -> Column:
    def find_spans_for_kind(kind: str) -> Column:
        pattern, is_valid = BASE_KINDS[kind]
        return transform(
            F.filter(
                find_regex_matches(text, pattern), lambda match: is_valid(match.value)
            ),
            lambda match: struct(lit(kind), match.start, match.end),
        ).cast(SPANS_SCHEMA)

    return concat(*map(find_spans_for_kind, BASE_KINDS))


def _is_seed(value: Column) -> Column:
    is_seed = lit(False)
    for pattern, is_valid in BASE_KINDS.values():
        is_seed |= value.rlike(rf"^(?:{pattern})\z") & is_valid(value)
    return is_seed


def _extract_mentions(text: Column) -> Column:
    """Extract candidate identifiers with their offsets and context ``patterns``."""

    def extract_context_patterns(match: Column) -> Column:
        before = lower(match.before)
        after = lower(match.after)
        contexts = [
            concat(regexp_extract(before, regex, 0), lit("*"))
            for regex in _LEFT_CONTEXT_PATTERNS
        ]
        contexts += [
            concat(lit("*"), regexp_extract(after, regex, 0))
            for regex in _RIGHT_CONTEXT_PATTERNS
        ]
        return array_remove(array(*contexts), "*")

    candidates = F.filter(
        find_regex_matches(text, _CANDIDATE_PATTERN, _CONTEXT_CHARACTERS),
        lambda match: (length(match.value) >= _MIN_LENGTH)
        & ~match.value.rlike(_NON_IDENTIFIER_PATTERN),
    )
    return transform(
        candidates,
        lambda match: match.dropFields("before", "after")
        .withField("is_seed", _is_seed(match.value))
        .withField("patterns", extract_context_patterns(match)),
    )


def discover_identifiers(
    mentions: DataFrame, rules: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the ``value`` and ``confidence`` of identifiers found by high-confidence patterns.

    A pattern's confidence is the mean confidence of its distinct values, smoothed with one extra
    unknown value, so duplicates add no weight. Iterates until no new identifiers are found.
    """
    edges = mentions.select(explode("patterns").alias("pattern"), "value", "is_seed")
    edges = materialize(edges.distinct())
    non_seed_edges = edges.filter("NOT is_seed").drop("is_seed")
    evidence = edges.selectExpr(
        "pattern",
        "1L AS strings",
        "bigint(is_seed) AS known",
        "double(is_seed) AS trust",
    )
    sum_exprs = [f"sum({name}) AS {name}" for name in ("strings", "known", "trust")]
    is_eligible = f"strings > greatest(known, {rules.min_support})"
    identifiers = edges.selectExpr("value", "0D AS confidence").limit(0)
    discount = 1.0
    while discount >= rules.threshold:
        pattern_stats = materialize(
            aggregate(evidence, ["pattern"], *sum_exprs).filter(is_eligible)
        )
        reliable_patterns = (
            pattern_stats.filter(f"known >= {rules.min_support}")
            .selectExpr("pattern", f"{discount} * trust / (strings + 1) AS confidence")
            .filter(f"round(confidence, 9) >= {rules.threshold}")
        )
        scored_edges = lookup_join(non_seed_edges, reliable_patterns, ["pattern"])
        scored_values = aggregate(
            scored_edges, ["value"], "max(confidence) AS confidence"
        )
        new_identifiers = materialize(
            scored_values.join(identifiers, "value", "left_anti")
        )
        if new_identifiers.isEmpty():
            break
        identifiers = identifiers.unionByName(new_identifiers)
        discount = discount * rules.decay
        new_evidence = lookup_join(
            non_seed_edges, new_identifiers, ["value"]
        ).selectExpr("pattern", "0", "1", "confidence")
        evidence = pattern_stats.union(new_evidence)
    return identifiers


def _find_pii_spans(
    docs: DataFrame, rules: BootstrapConfig, with_secrets: bool = False
) -> DataFrame:
    """Return ``key``, ``copies`` and ``spans`` for each distinct text that contains PII."""
    text = col("text")
    is_candidate = sanitized_text().rlike("[0-9@_]")
    base_spans = _find_base_spans(text)
    if with_secrets:
        is_candidate |= has_secret_pattern(sanitized_text())
        base_spans = concat(base_spans, find_secret_pattern_spans(text))
    scanned = (
        docs.filter(is_candidate)
        .select(text_key(), sanitized_text().alias("text"))
        .select(
            "key", base_spans.alias("base"), _extract_mentions(text).alias("mentions")
        )
    )
    first_exprs = (f"first({name}) AS {name}" for name in ("base", "mentions"))
    distinct_texts = materialize(
        aggregate(scanned, ["key"], "count(*) AS copies", *first_exprs)
    )
    mentions = distinct_texts.select("key", inline("mentions"))
    identifiers = discover_identifiers(mentions, rules)
    discovered_spans = aggregate(
        lookup_join(
            mentions.filter("NOT is_seed"), identifiers, ["value"], "left_semi"
        ),
        ["key"],
        f"sort_array(collect_list(struct('{DISCOVERED_KIND}' AS kind, start, end))) AS added",
    )
    return (
        distinct_texts.join(discovered_spans, "key", "left")
        .selectExpr("key", "copies", "concat(base, ifnull(added, array())) AS spans")
        .filter("size(spans) > 0")
    )


def find_personal_data(
    docs: DataFrame, rules: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add the PII ``spans`` of each text, ordered by kind and then by start offset.

    Matches of :data:`BASE_KINDS` are always included and may overlap. Every mention of a discovered
    value is added as an ``identifier``, regardless of context. Null and empty texts have no spans.
    Spans depend only on the texts, so duplicate rows get the same spans and ids may be null. Texts
    are never truncated, empty input gives empty output, and existing columns with the same name as
    an output column are overwritten.
    """
    findings = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_pii_spans(docs, rules)
    )
    return join_findings(docs, findings, spans=array().cast(SPANS_SCHEMA))


def redact_personal_data(
    docs: DataFrame,
    rules: BootstrapConfig = BootstrapConfig(),
    with_secrets: bool = False,
) -> DataFrame:
    """Replace PII in each document with placeholders such as ``<EMAIL>``.

    If ``with_secrets`` is set, the same scan replaces known credential formats with ``<SECRET>``.

    All rows and columns are preserved. Rows without findings, including null texts, are unchanged.
    In redacted rows, ``n_chars`` is updated if the column exists. Texts are never truncated,
    duplicate rows are redacted identically, and empty input gives empty output.
    """
    findings = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_pii_spans(docs, rules, with_secrets)
    )
    clean_docs, flagged_docs = split_by_findings(add_text_keys(docs), findings)
    return clean_docs.select("row").union(redact_spans(flagged_docs)).select("row.*")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email, IP address, card number, phone number and identifier spans."""
    docs = read_input(spark, data_dir).select("doc_id", "text")
    return build_span_report(find_personal_data(docs), list(BASE_KINDS))
