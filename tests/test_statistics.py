"""Test analyses that cannot be expressed in SQL against pure Python reference implementations."""

import math
import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from pairstats.analysis.poisson import pack_counts, sample_poisson, unpack_counts
from pairstats.analysis.rankings import rank_chains, rank_normalized
from pairstats.analysis.scores import control_false_discoveries
from pairstats.analysis.stability import estimate_top_k_stability
from pairstats.lexicon.similarity import find_similar_follower_sets
from pairstats.operators.class_signatures import class_candidates
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, count_pairs
from pairstats.operators.signatures import build_signature_buckets
from pairstats.operators.similarity_join import Threshold, find_similar_profiles
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import PAIR_COUNTS_SCHEMA, create_literal_df
from tests.brute_force import (
    get_top_pairs,
    decade_counts,
    find_significant_pairs,
    score_all_pairs,
    top_lists,
)
from tests.odd_data import generate_random_rows, sample_zipf_word
from tests.support import (
    LOW_THRESHOLD_CONF,
    assert_same_rows,
    create_filtered_df,
    session_settings,
    create_stopwords,
)

ROWS = generate_random_rows(4, 1500)
DECADE_COUNTS = decade_counts(ROWS)


@pytest.fixture(scope="module")
def pairs(spark):
    return materialize(count_pairs(create_filtered_df(spark, ROWS), BY_DECADE))


@pytest.mark.parametrize("rate", [0.01, 0.3])
def test_benjamini_hochberg(pairs, rate):
    expected = []
    for group, counts in DECADE_COUNTS.items():
        scores = score_all_pairs(counts)
        significant = find_significant_pairs(scores, rate)
        expected += [
            (*group, *pair, counts[pair], scores[pair], len(counts))
            for pair in significant
        ]
    assert 0 < len(expected) < sum(map(len, DECADE_COUNTS.values()))
    assert_same_rows(control_false_discoveries(pairs, rate), expected)


def test_rank_normalized_merges_spellings_and_normalizes_stopwords(spark):
    def normalize(word):
        decomposed = unicodedata.normalize("NFKD", word)
        stripped = "".join(
            c for c in decomposed if unicodedata.category(c) not in ("Mn", "Cf")
        )
        return re.sub(r"^[\W_]+|[\W_]+$", "", stripped.lower())

    normalized_rows, spellings = [], defaultdict(set)
    for lang, w1, w2, year, count in ROWS:
        pair = normalize(w1), normalize(w2)
        if all(pair) and not (lang == "he" and "tea" in pair):
            normalized_rows.append((lang, *pair, year, count))
            spellings[lang, year // 10 * 10, *pair].add((w1, w2))
    counts = decade_counts(normalized_rows)
    expected = [
        (
            lang,
            d,
            rank,
            w1,
            w2,
            counts[lang, d][w1, w2],
            len(spellings[lang, d, w1, w2]),
            score,
        )
        for lang, d, rank, w1, w2, score in top_lists(normalized_rows)
    ]
    assert any(row[6] > 1 for row in expected)
    stopwords = create_stopwords(spark, he=["TEA!", "..."])
    assert_same_rows(
        rank_normalized(create_filtered_df(spark, ROWS), stopwords), expected
    )


@pytest.mark.parametrize("k", [1, 4, 30])
def test_rank_chains_matches_brute_force_for_hub_with_tied_edges(spark, k):
    rng = random.Random(k)
    edges = {}
    for word in (f"w{i}" for i in range(40)):
        edges[word, "hub"] = edges["hub", word] = rng.choice(
            [11.0, 12.0, 11 + 3 * rng.random()]
        )
    rows = [("en", 1990, *pair, 1, 1, 1, 9, score) for pair, score in edges.items()]
    schema = f"{PAIR_COUNTS_SCHEMA}, c1 bigint, c2 bigint, n bigint, llr double"
    chains = sorted(
        (-min(x, y), -max(x, y), w1, w2, w3)
        for ((w1, w2), x), ((middle, w3), y) in product(edges.items(), repeat=2)
        if middle == w2 and w1 != w3
    )
    expected = [
        ("en", 1990, rank, *c[2:], -c[0], -c[1]) for rank, c in enumerate(chains[:k], 1)
    ]
    assert_same_rows(rank_chains(create_literal_df(spark, rows, schema), k), expected)


def assert_finds_all_similar_profiles(spark, profiles, measure, min_similarity):
    expected = []
    for (a, x), (b, y) in combinations(profiles.items(), 2):
        overlap = sum(x[feature] * y[feature] for feature in x.keys() & y.keys())
        sq_norm_a, sq_norm_b = (
            sum(weight**2 for weight in vector.values()) for vector in (x, y)
        )
        denominator = (
            sq_norm_a + sq_norm_b - overlap
            if measure == "jaccard"
            else math.sqrt(sq_norm_a * sq_norm_b)
        )
        if min(len(x), len(y)) >= 3 and overlap / denominator >= min_similarity - 1e-12:
            expected.append(("en", a, b, sq_norm_a, sq_norm_b, overlap))
    assert len(expected) > 20
    rows = [
        ("en", word, *entry)
        for word, profile in profiles.items()
        for entry in profile.items()
    ]
    entries_df = create_literal_df(
        spark, rows, "lang string, word string, feature string, weight double"
    )
    threshold = getattr(Threshold, measure)(min_similarity)
    assert_same_rows(
        find_similar_profiles(materialize(entries_df), threshold, 3), expected
    )


@pytest.mark.parametrize(
    "measure, minimum", [("jaccard", 0.25), ("jaccard", 0.5), ("cosine", 0.6)]
)
def test_similarity_join_finds_all_similar_pairs(spark, monkeypatch, measure, minimum):
    # Treat some profiles as wide, and split buckets whenever that reduces the cost at all.
    monkeypatch.setattr("pairstats.operators.similarity_join._WIDE", 7)
    monkeypatch.setattr("pairstats.operators.signatures._MEMBER_COST", 0)
    rng = random.Random(5)
    weights = [1.0] if measure == "jaccard" else [0.3, 1.0, 2.7]
    profiles = {
        f"w{n:03}": {
            sample_zipf_word(rng, 10): rng.choice(weights)
            for _ in range(rng.randint(1, 14))
        }
        for n in range(120)
    }
    assert_finds_all_similar_profiles(spark, profiles, measure, minimum)


@pytest.mark.parametrize(
    "measure, minimum, size", [("jaccard", 0.5, 3), ("cosine", 0.7, 2)]
)
def test_similarity_join_finds_all_pairs_for_wide_skewed_profiles(
    spark, monkeypatch, measure, minimum, size
):
    monkeypatch.setattr("pairstats.operators.similarity_join._WIDE", 40)
    monkeypatch.setattr("pairstats.operators.similarity_join._CROWDED", 2)
    monkeypatch.setattr("pairstats.operators.class_signatures._SUBSET_SIZES", [size])
    spy_results = []

    def spy_class_candidates(entries_df, skewed_df, both_keep):
        # Inflate the cost of single-feature joins so that signatures are used wherever possible.
        high_cost_df = skewed_df.selectExpr("lang", "word", "1e9 AS meetings")
        spy_results.append(class_candidates(entries_df, high_cost_df, both_keep))
        return spy_results[-1]

    monkeypatch.setattr(
        "pairstats.operators.similarity_join.class_candidates", spy_class_candidates
    )
    rng, profiles = random.Random(7), {}
    weights = [1.0] if measure == "jaccard" else [0.9, 1.0]
    for cluster in range(40):
        pool = rng.sample(range(900), rng.randint(45, 75))
        for member in range(6):
            features = [
                -1,
                -2,
                *rng.sample(pool, rng.randint(len(pool) // 2, len(pool) * 4 // 5)),
            ]
            profiles[f"w{cluster:02}.{member}"] = {
                str(feature): rng.choice(weights) for feature in features
            }
    assert_finds_all_similar_profiles(spark, profiles, measure, minimum)
    assert spy_results[0][0].count() > 50


def test_words_sharing_only_common_followers_are_not_matched(spark):
    followers_expr = "explode(array(',', '.', 'and', 'x' || id, 'y' || id)) AS w2"
    pairs_df = spark.range(60_000).selectExpr(
        "'en' AS lang", "'w' || id AS w1", followers_expr
    )
    assert find_similar_follower_sets(materialize(pairs_df)).isEmpty()


def test_signatures_limit_candidate_pairs_for_words_with_only_common_followers(spark):
    rng = random.Random(6)
    feature_sets = [rng.sample(range(40), 4) for _ in range(5000)]
    frequencies = Counter(feature for features in feature_sets for feature in features)
    rows = [
        (str(word), str(f), frequencies[f])
        for word, features in enumerate(feature_sets)
        for f in features
    ]
    entries_df = create_literal_df(
        spark, rows, "word string, feature string, spread bigint"
    )
    weighted_df = entries_df.selectExpr(
        "*", "'en' AS lang", "1L AS weight", "4L AS mass"
    )
    members_df = build_signature_buckets(weighted_df, both_keep=0.5, one_keeps=2 / 3)
    buckets_df = aggregate(
        members_df, ["bucket"], "count(*) * count_if(is_short) AS meetings"
    )
    single_feature_candidates = sum(frequency**2 for frequency in frequencies.values())
    assert (
        buckets_df.selectExpr("sum(meetings)").first()[0]
        < single_feature_candidates / 50
    )


@pytest.fixture(scope="module")
def true_stay_shares():
    rng = np.random.default_rng(0)
    top_k_hits = Counter()
    num_resamples = 1000
    for (group, counts), _ in product(DECADE_COUNTS.items(), range(num_resamples)):
        resampled = +Counter(
            dict(zip(counts, rng.poisson(list(counts.values())).tolist()))
        )
        top_k_hits.update(
            (*group, w1, w2) for _, w1, w2, _ in get_top_pairs(resampled, 3)
        )
    return {key: count / num_resamples for key, count in top_k_hits.items()}


def test_top_k_stability_matches_reference_bootstrap(
    spark, pairs, true_stay_shares, monkeypatch
):
    rows = estimate_top_k_stability(pairs, k=3).collect()
    assert_same_rows(
        (row[:5] for row in rows), (entry[:5] for entry in top_lists(ROWS, 3))
    )
    assert any(0.2 < row.stay_probability < 0.8 for row in rows)
    for lang, decade, _, w1, w2, probability in rows:
        assert probability == pytest.approx(
            true_stay_shares[lang, decade, w1, w2], abs=0.15
        )

    monkeypatch.setattr("pairstats.analysis.stability._ROWS_AT_A_TIME", 5)
    with session_settings(
        spark, LOW_THRESHOLD_CONF | {"spark.sql.shuffle.partitions": 5}
    ):
        assert sorted(
            estimate_top_k_stability(pairs.repartition(2), k=3).collect()
        ) == sorted(rows)


@pytest.mark.parametrize("mean", [1, 100, 101, 5 * 10**9])
def test_poisson_samples_have_expected_moments_and_pack_losslessly(mean):
    seeds = np.random.default_rng(1).integers(2**63, size=300)
    samples = sample_poisson(seeds, np.full(300, mean), 200)
    assert samples.mean() == pytest.approx(mean, abs=0.02 * mean**0.5)
    assert samples.var() == pytest.approx(mean, rel=0.03)
    assert samples.sum(axis=0).var() == pytest.approx(300 * mean, rel=0.35)
    assert (unpack_counts(pack_counts(samples), 200) == samples).all()
