"""Tests for PII detection against reference regexes, identifier discovery and redaction.

All addresses, numbers and usernames in this module are synthetic test data.
"""

import hashlib
import random
import re
from collections import defaultdict

from pairstats.llm.pii import (
    discover_identifiers,
    find_personal_data,
    personal_data_spans,
    redact_personal_data,
)
from pairstats.sources.tables import create_literal_df
from tests.llm.support import (
    documents,
    collect_by_doc_id,
    format_spans,
    read_table_rows,
)
from tests.support import assert_same_rows, get_physical_plan


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts):
    return collect_by_doc_id(find_personal_data(documents(spark, texts)), "spans")


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"..  --+@()_aé\0\n\U0001f600",
        "1",
        "07",
        "255",
        "256",
        "a@b.c",
        "10.0.0.1",
    ]
    fragments += [
        "+49 30 1234",
        "4111 1111 1111 1111",
        "4111111111111112",
        "00000000000001",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1500)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "1.2.3.4.5.6.7.8",
        "99999999999.1.1.1",
    ]
    actual = collect_pii_spans(spark, texts)
    base_spans = [
        [tuple(span) for span in spans if span.kind in REFERENCE_PII_RULES]
        for spans in actual
    ]
    assert base_spans == [reference_spans(text) for text in texts]


def test_redaction_handles_long_runs_and_many_matches(spark):
    runs = ["7" * 300_000, "1 " * 150_000, "a" * 300_000 + " @", "a." * 150_000 + " _"]
    texts = [*runs, "x@y" + ".z" * 100_000, "é 10.0.0.1 " * 20_000]
    redacted = collect_by_doc_id(redact_personal_data(documents(spark, texts)), "text")
    assert redacted == [*runs, "<EMAIL>", "é <IP> " * 20_000]


def test_discovers_identifiers_iteratively_from_seed_contexts(spark):
    handles = [f"night_owl{i}" for i in range(20)]
    texts = [f"Please reach me at user{i}@example.org" for i in range(200)]
    texts += [f"Just reach me at {handle}" for handle in handles]
    texts += [f"Chat handle: {handle}" for handle in handles]
    cases = {
        "Chat handle: early_bird7": ["early_bird7"],
        "Yesterday night_owl3 won": ["night_owl3"],
        "Or reach me at 030 555 0199.": ["030 555 0199"],
        "Please reach me at 12:30:00": [],
        "We sold 1234567 boxes of part AB-12345": [],
    }
    actual = collect_pii_spans(spark, [*cases, *texts])
    for (text, expected), spans in zip(cases.items(), actual):
        assert [(kind, text[start:end]) for kind, start, end in spans] == [
            ("identifier", value) for value in expected
        ]


def reference_discoveries(mentions):
    """Return a {value: confidence} dict of newly discovered identifiers for each iteration."""
    values_by_pattern = defaultdict(set)
    iterations = []
    known = {value: 1.0 for value, is_seed, _ in mentions if is_seed}
    for value, _, patterns in mentions:
        for pattern in patterns:
            values_by_pattern[pattern].add(value)
    while True:
        discovered = defaultdict(float)
        for values in values_by_pattern.values():
            confidence = (
                0.9 ** len(iterations)
                * sum(known.get(v, 0) for v in values)
                / (len(values) + 1)
            )
            if len(values & known.keys()) >= 3 and round(confidence, 9) >= 0.7:
                discovered |= {
                    value: max(discovered[value], confidence)
                    for value in values - known.keys()
                }
        if not discovered:
            return iterations
        iterations.append(discovered)
        known |= discovered


def test_confidence_propagation_matches_reference(spark):
    rng, mentions = random.Random(2), []
    for pattern in map(str, range(150)):
        for is_seed, max_mentions in ((True, 25), (False, 6)):
            values = (
                f"{is_seed}{rng.randrange(200)}"
                for _ in range(rng.randint(1, max_mentions))
            )
            mentions += [(value, is_seed, [pattern]) for value in values]
    mentions += [(f"True{n}", True, ["sure"]) for n in range(200)]
    mentions += [(f"first{n}", False, ["sure", "next"]) for n in range(25)]
    mentions.append(("second", False, ["next"]))
    iterations = reference_discoveries(mentions)
    assert len(iterations) > 1
    mentions_df = create_literal_df(
        spark, mentions, "value string, is_seed boolean, patterns array<string>"
    )
    assert_same_rows(
        discover_identifiers(mentions_df),
        [item for iteration in iterations for item in iteration.items()],
    )


def test_ambiguous_contexts_and_duplicate_seeds_yield_no_identifiers(spark):
    texts = [f"see {i}x@example.org" for i in range(5)]
    texts += [f"see item_{i}" for i in range(5)]
    texts += [f"{word} mail to same@example.org" for word in "abcdefgh" * 5] + [
        "mail to box_12"
    ]
    assert {
        span.kind for spans in collect_pii_spans(spark, texts) for span in spans
    } == {"email"}


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark):
    prefix, suffix = "\U0001f600" * 1020, "é" * 2000
    cases = {
        None: None,
        "": "",
        "clean, version 2.0": "clean, version 2.0",
        "\U0001f600 a@b.co,\n1.2.3.4": "\U0001f600 <EMAIL>,\n<IP>",
        "to 10.0.0.1@host.org now": "to <EMAIL> now",
        "+1 (555) 010-9999 or 4111-1111-1111-1111!": "<PHONE> or <CARD>!",
        f"{prefix} a@b.co {suffix}": f"{prefix} <EMAIL> {suffix}",
    }
    assert collect_by_doc_id(redact_personal_data(documents(spark, cases)), "text") == [
        *cases.values()
    ]


def test_query_reports_base_spans_without_python_udfs(spark, sample_dir):
    result_df = personal_data_spans(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    expected = {
        row["doc_id"]: reference_spans(row["text"])
        for row in read_table_rows(sample_dir)
    }
    assert any(expected.values())
    for row in result_df.collect():
        spans = expected.pop(row.doc_id)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        assert (
            row.base_sha256 == hashlib.sha256(format_spans(spans).encode()).hexdigest()
        )
        assert row.spans.startswith(format_spans(spans))
    assert not expected
