"""Tests that phrase marking shuffles phrase matches without shuffling or storing all bigrams."""

import random
from collections import Counter
from itertools import pairwise

from pairstats.analysis.documents import mark_phrases, tokenize_documents
from pairstats.sources.tables import SCHEMAS, create_literal_df
from tests.brute_force import score_all_pairs
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    measure_input_rows,
    session_settings,
    measure_shuffle_rows,
)

# When frequent enough in the documents, these words are inferred as the language's stopwords.
COMMON_WORDS = [f"z{letter}" for letter in "abcdefghijklmnopqrstuvwxy"]


def test_non_phrase_pairs_are_not_shuffled_when_phrases_exceed_broadcast_limit(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(300)]
    texts = [rng.choices(words, k=200) + ["ad", "hoc"] * (n < 20) for n in range(100)]
    rows = [(n, "en", tokens) for n, tokens in enumerate(texts)]
    docs_df = create_literal_df(
        spark, rows, "doc_id bigint, lang string, tokens array<string>"
    )
    marked_rows = []
    with session_settings(spark, NO_BROADCAST_CONF):
        assert (
            measure_shuffle_rows(
                spark, lambda: marked_rows.extend(mark_phrases(docs_df).collect())
            )
            < 10_000
        )
    assert sorted(
        row.doc_id for row in marked_rows if "ad_hoc" in row.marked_text
    ) == list(range(20))
    assert_same_rows(mark_phrases(docs_df), marked_rows)


def test_rare_pairs_contribute_to_scores_without_being_rescanned(spark):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(200)]
    texts = [rng.choices(words, k=200) for _ in range(150)]
    counts = Counter(pair for tokens in texts for pair in pairwise(tokens))
    w1_counts, w2_counts = Counter(), Counter()
    for (w1, w2), count in counts.items():
        w1_counts[w1] += count
        w2_counts[w2] += count
    expected_phrases = {
        (w1, w2)
        for (w1, w2), llr in score_all_pairs(counts).items()
        if counts[w1, w2] >= 5
        and llr >= 10.83
        and counts[w1, w2] * counts.total() > w1_counts[w1] * w2_counts[w2]
    }
    assert 0 < len(expected_phrases) < sum(count >= 5 for count in counts.values())

    rows = [(n, "en", tokens) for n, tokens in enumerate([*texts, COMMON_WORDS * 500])]
    docs_df = create_literal_df(
        spark, rows, "doc_id bigint, lang string, tokens array<string>"
    )
    marked_rows = []
    assert measure_input_rows(
        spark, lambda: marked_rows.extend(mark_phrases(docs_df).collect())
    ) < len(counts)
    marked_phrases = {
        word for row in marked_rows for word in row.marked_text.split() if "_" in word
    }
    assert marked_phrases == {"_".join(pair) for pair in expected_phrases}


def test_handles_nulls_empty_documents_and_duplicate_ids(spark, any_size):
    rows = [(n, "Ad hoc", "en") for n in range(5)] + [
        (5, " ".join(COMMON_WORDS * 40), "en")
    ]
    rows += [(6, "rare words " + "and more za " * 4, "en")] + [
        (7, "za ad hoc", "en")
    ] * 2
    rows += [(8, None, "en"), (9, "ad hoc", None), (10, "", "en"), (11, "ad hoc", "la")]
    marked_df = mark_phrases(
        tokenize_documents(create_literal_df(spark, rows, SCHEMAS["documents"]))
    )
    assert_same_rows(
        marked_df.filter("doc_id != 5").select("doc_id", "marked_text"),
        [(n, "ad_hoc") for n in range(5)]
        + [(6, "rare words" + " and more za" * 4), (10, ""), (11, "ad hoc")]
        # Phrase matches are grouped by doc_id, so each duplicate row gets the markers of both.
        + [(7, "za ad_hoc_")] * 2,
    )
