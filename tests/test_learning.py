"""Tests that models recover known structure in synthetic data and generalize to held-out data."""

import random
from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pytest

from pairstats.learning.classes import learn_word_classes, mutual_information
from pairstats.learning.classifier import Classifier
from pairstats.learning.function_words import learn_stopword_files
from pairstats.learning.history_clusters import cluster_histories, build_pair_histories
from pairstats.learning.next_word import NextWordModel
from pairstats.learning.phrases import (
    PHRASE_FEATURES,
    compute_phrase_statistics,
    train_phrase_classifier,
)
from pairstats.learning.suggestions import suggest_partners
from pairstats.learning.survival import forecast_survival
from pairstats.learning.topics import TopicModel, likelihood_convergence
from pairstats.lexicon.similarity import build_association_profiles
from pairstats.operators.counts import BY_DECADE, BY_LANG, count_pairs
from pairstats.plans.ingest import load_stopword_sets
from pairstats.sources.reports import REPORT_NAME
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import SCHEMAS, create_literal_df
from tests.brute_force import decade_counts, roc_auc
from tests.odd_data import generate_random_rows
from tests.support import (
    assert_same_rows,
    create_filtered_df,
    read_report,
    session_settings,
)

NOISE_ROWS = generate_random_rows(8, 150)

# Different partitioning changes the summation order, shifting fitted probabilities by about 1e-9.
ALT_PARTITIONING_CONF = {"spark.sql.shuffle.partitions": 7}


def family_of(word):
    return word.split(".")[0]


def generate_clustered_rows(seed, year=1995, families=range(4), members=12, links=8):
    """Generate rows that pair words from the same family, such as ``f2.5 f2.11``."""
    rng = random.Random(seed)
    return [
        ("en", f"f{family}.{member}", f"f{family}.{partner}", year, rng.randint(3, 9))
        for family, member in product(families, range(members))
        for partner in rng.sample(range(members), links)
    ]


def create_pair_counts_df(spark, rows, group_cols=BY_LANG):
    return materialize(count_pairs(create_filtered_df(spark, rows), group_cols))


def test_next_word_probabilities_sum_to_one_over_seen_and_unseen_pairs(spark, tmp_path):
    NextWordModel.fit(create_pair_counts_df(spark, NOISE_ROWS), str(tmp_path / "model"))
    contexts = {(row[0], row[1]) for row in NOISE_ROWS} | {("en", "unknown")}
    query_pairs = [
        (lang, w1, row[2])
        for lang, w1 in contexts
        for row in NOISE_ROWS
        if row[0] == lang
    ]
    query_df = create_literal_df(
        spark, query_pairs, "lang string, w1 string, w2 string"
    )
    scored_df = NextWordModel(spark, str(tmp_path / "model")).score(query_df)
    sums_df = scored_df.groupBy("lang", "w1").sum("probability")
    assert_same_rows(sums_df, [(*context, 1.0) for context in contexts])


@pytest.fixture
def training_rows(monkeypatch):
    """Capture the pairs, labels and features passed to each ``Classifier.fit`` call."""
    captured_dfs, original_fit = [], Classifier.fit

    def spy_fit(features, train_df):
        captured_dfs.append(
            train_df.selectExpr("lang", "w1", "w2", "positives", "negatives", *features)
        )
        return original_fit(features, train_df)

    monkeypatch.setattr(Classifier, "fit", spy_fit)
    return captured_dfs


def test_phrase_classifier_does_not_train_on_held_out_labels(
    spark, tmp_path, training_rows
):
    rng = random.Random(9)
    phrases = [
        ("en", f"a{n}", f"b{n % 90}", 1990, rng.randint(2, 60)) for n in range(200)
    ]
    non_phrases = generate_random_rows(9, 900)
    true_labels = {row[:3]: True for row in phrases} | {
        row[:3]: False for row in non_phrases
    }
    labels = [
        (label_id, *pair, is_phrase != (rng.random() < 0.04), label_id % 3 == 0)
        for label_id, (pair, is_phrase) in enumerate(true_labels.items())
    ]
    labels += [
        (-1, "en", "a1", "b1", None, False),
        (-2, "en", "not", "there", True, False),
    ]
    stats_df = compute_phrase_statistics(
        create_filtered_df(spark, phrases + non_phrases).selectExpr(
            "*", "bigint(NULL) AS volume_count"
        )
    )

    def train_and_predict(label_rows, name):
        labels_df = create_literal_df(spark, label_rows, SCHEMAS["pair_labels"])
        train_phrase_classifier(stats_df, labels_df, str(tmp_path / name))
        scored_df = Classifier.load(PHRASE_FEATURES, str(tmp_path / name)).predict(
            stats_df
        )
        return {
            (row.lang, row.w1, row.w2): row.probability for row in scored_df.collect()
        }

    predictions = train_and_predict(labels, "model")
    auc = roc_auc((predictions[label[1:4]], label[4]) for label in labels if label[5])
    assert auc > 0.85
    assert read_report(tmp_path / "model" / REPORT_NAME)["auc"] == pytest.approx(auc)
    flipped_labels = [
        (*label[:4], not label[4], True) if label[5] else label for label in labels
    ]
    with session_settings(spark, ALT_PARTITIONING_CONF):
        assert train_and_predict(flipped_labels, "flipped") == pytest.approx(
            predictions, abs=1e-6
        )
    assert_same_rows(training_rows[0], training_rows[1].collect())


@pytest.mark.parametrize("cases", [[], [(1.0, 5, 0)], [(1.0, 5, 0), (-1.0, 0, 5)]])
def test_classifier_fits_empty_single_class_and_separable_data(spark, cases):
    train_df = create_literal_df(
        spark, cases, "x double, positives bigint, negatives bigint"
    )
    scored_df = Classifier.fit(["x", "1"], train_df).predict(
        create_literal_df(spark, [[1.0]], "x double")
    )
    probability = scored_df.first().probability
    assert 0.9 < probability <= 1 if cases else probability == pytest.approx(0.5)


def test_survival_forecast_does_not_leak_future_data(spark, tmp_path, training_rows):
    rng, rows = random.Random(10), []
    for pair_id in range(500):
        count, start_year = rng.randint(3, 60), rng.randint(1950, 1999)
        end_year = min(2009, start_year + int(rng.random() * count))
        rows += [
            ("en", f"a{pair_id}", f"b{pair_id}", y, count)
            for y in range(start_year, end_year + 1, 3)
        ]

    def forecast(input_rows, name):
        forecast_df = forecast_survival(
            create_filtered_df(spark, input_rows), str(tmp_path / name)
        )
        return {row[:3]: row.probability for row in forecast_df.collect()}

    predictions = forecast(rows + NOISE_ROWS, "all")
    surviving_pairs = {row[:3] for row in rows if row[3] >= 2000}
    eval_pairs = {row[:3] for row in rows if 1990 <= row[3] < 2000}
    assert (
        roc_auc((predictions[pair], pair in surviving_pairs) for pair in eval_pairs)
        > 0.8
    )
    past_rows = [row for row in rows + NOISE_ROWS if row[3] < 2000]
    with session_settings(spark, ALT_PARTITIONING_CONF):
        assert forecast(past_rows, "past") == pytest.approx(predictions, abs=1e-6)
    assert_same_rows(training_rows[0], training_rows[1].collect())


@pytest.mark.parametrize("giant", [[], [("en", "big", "pair", 1995, 4 * 10**9)]])
def test_word_classes_outperform_round_robin_frequency_baseline(spark, giant):
    rows = (
        generate_clustered_rows(14, families=range(10), members=30) + NOISE_ROWS + giant
    )
    assignments = learn_word_classes(create_pair_counts_df(spark, rows)).collect()
    frequencies = Counter()
    for lang, w1, w2, _, count in rows:
        frequencies[lang, w1] += count
        frequencies[lang, w2] += count
    assert sorted(row[:3] for row in assignments) == sorted(
        (*w, n) for w, n in frequencies.items()
    )

    def score_classes(classes):
        contingency_table = np.zeros((16, 16))
        for lang, w1, w2, _, count in rows:
            if lang == "en":
                contingency_table[classes[w1], classes[w2]] += count
        return mutual_information(contingency_table)

    ranked_words = sorted(
        (-count, word) for (lang, word), count in frequencies.items() if lang == "en"
    )
    baseline_classes = {word: rank % 16 for rank, (_, word) in enumerate(ranked_words)}
    learned_classes = {
        row.word: row.word_class for row in assignments if row.lang == "en"
    }
    assert score_classes(learned_classes) > 1.25 * score_classes(baseline_classes)


def test_histories_from_same_era_share_a_cluster(spark, tmp_path):
    rng = random.Random(15)
    rows = [
        ("en", f"era{era}", f"w{word_id}", era + offset, rng.randint(5, 9))
        for era, word_id, offset in product((1600, 1750, 1900), range(30), (0, 10, 20))
    ]
    rows += [("he", "\\", ",", year, 1) for year in (1400, 1990, 2099)]
    rows += [("xx", "too", "short", 1990, 1)]
    histories_df = build_pair_histories(create_pair_counts_df(spark, rows, BY_DECADE))
    assignments = cluster_histories(
        histories_df, str(tmp_path / "centres"), clusters=3
    ).collect()
    assert len(assignments) == 91
    era_clusters = {(row.w1, row.cluster) for row in assignments if row.lang == "en"}
    assert sorted(cluster for _, cluster in era_clusters) == [0, 1, 2]
    centroid_sums_df = (
        spark.read.parquet(str(tmp_path / "centres"))
        .groupBy("lang", "cluster")
        .sum("share")
    )
    assert [row[2] for row in centroid_sums_df.collect()] == pytest.approx([1] * 4)


def test_topic_model_recovers_word_families_and_decade_weights(spark):
    rows = (
        generate_clustered_rows(16, 1985, [0])
        + generate_clustered_rows(17, 1995, [1])
        + generate_clustered_rows(18, 2005, [0, 1])
    )
    rows += [row for row in NOISE_ROWS if row[0] == "he"]
    model = TopicModel.fit(create_pair_counts_df(spark, rows), topics=2)
    weights = model.weights_by_decade(
        create_pair_counts_df(spark, rows, BY_DECADE)
    ).collect()
    weight_sums, family_weights = Counter(), {}
    for row in weights:
        weight_sums[row.lang, row.decade] += row.weight
        if row.lang == "en":
            (family,) = set(map(family_of, row.top_words))
            family_weights[family, row.decade] = row.weight
    assert list(weight_sums.values()) == pytest.approx([1] * len(decade_counts(rows)))
    assert family_weights["f0", 1980] > 0.9 and family_weights["f1", 1990] > 0.9
    assert family_weights["f0", 2000] == pytest.approx(0.5, abs=0.1)


def test_overlapping_topics_are_recovered_with_their_weights(spark):
    # Four topics in a ring: each has twelve unique words and shares six with each neighbour.
    true_weights = {1980: [0.5, 0.3, 0.15, 0.05], 1990: [0.1, 0.2, 0.3, 0.4]}
    topics = [
        [f"own{topic}.{n}" for n in range(12)]
        + [f"shared{(topic + side) % 4}.{n}" for side in (0, 1) for n in range(6)]
        for topic in range(4)
    ]
    rng = random.Random(21)
    rows = [
        ("en", *rng.choices(words, k=2), decade, 1)
        for decade, weights in true_weights.items()
        for words in rng.choices(topics, weights, k=4000)
    ]
    convergence = likelihood_convergence()
    model = TopicModel.fit(
        create_pair_counts_df(spark, rows), topics=4, progress=convergence
    )
    actual = {}
    for row in model.weights_by_decade(
        create_pair_counts_df(spark, rows, BY_DECADE)
    ).collect():
        (family,) = (
            f"own{n}"
            for n, words in enumerate(topics)
            if set(row.top_words) <= set(words)
        )
        actual[row.decade, family] = row.weight
    expected = {
        (d, f"own{topic}"): true_weights[d][topic]
        for d in true_weights
        for topic in range(4)
    }
    assert actual == pytest.approx(expected, abs=0.04)
    assert np.diff(convergence.history["en"]).min() > -1e-6


def test_suggestions_recover_held_out_pairs(spark):
    rows = generate_clustered_rows(19, members=20, links=14)
    held_out = set(rows[::15])
    train_rows = [row for row in rows if row not in held_out] + NOISE_ROWS
    suggested = {
        (r.lang, r.w1, r.w2)
        for r in suggest_partners(create_pair_counts_df(spark, train_rows)).collect()
    }
    assert suggested.isdisjoint(row[:3] for row in train_rows)
    assert np.mean([row[:3] in suggested for row in held_out]) > 0.9


def test_suggestions_match_brute_force_scoring(spark):
    counts_df = create_pair_counts_df(
        spark, generate_clustered_rows(22, members=30, links=12) + NOISE_ROWS
    )
    profiles = {}
    for lang, word, feature, weight in build_association_profiles(counts_df).collect():
        profiles.setdefault((lang, word), {})[feature] = weight
    seen_pairs = {row[:3] for row in counts_df.collect()}
    votes = defaultdict(lambda: defaultdict(list))
    for ((lang, w1), profile), ((other_lang, word), other_profile) in permutations(
        profiles.items(), 2
    ):
        norm_product = np.linalg.norm([*profile.values()]) * np.linalg.norm(
            [*other_profile.values()]
        )
        cosine = (
            sum(profile[w2] * other_profile.get(w2, 0) for w2 in profile) / norm_product
        )
        if (
            lang == other_lang
            and cosine >= 0.5
            and min(len(profile), len(other_profile)) >= 5
        ):
            for w2 in (w2 for w2 in other_profile if (lang, w1, w2) not in seen_pairs):
                votes[lang, w1][w2].append(cosine * other_profile[w2])
    expected = []
    for word_key, scores in votes.items():
        top_words = sorted(scores, key=lambda w2: (-round(sum(scores[w2]), 6), w2))[:2]
        expected += [
            (*word_key, rank, w2, sum(scores[w2]), len(scores[w2]))
            for rank, w2 in enumerate(top_words, 1)
        ]
    assert len(expected) > 100
    assert_same_rows(
        suggest_partners(counts_df, 0.5, k=2).drop("best_supporter"), expected
    )


def test_learned_stopword_files_contain_short_words_with_many_partners(spark, tmp_path):
    rng = random.Random(23)
    nouns = [f"noun{n}" for n in range(300)]
    first_words = ["of", "של", "#to", "frequent"]
    values = [
        f"{w1} {noun}\t1990\t1" for w1 in first_words for noun in rng.sample(nouns, 40)
    ]
    values += [f"{noun} a\x01\t1990\t1" for noun in nouns] + ["ad hoc\t1990\t9"] * 500
    values += ["of of\t1990\t1", "of of\t1991\t1", "of", None]
    records = [(0, "en", None, value) for value in values] + [(0, "../x", None, "junk")]
    records_df = create_literal_df(spark, records, SCHEMAS["ngram_records"])
    stopwords_df = learn_stopword_files(records_df, str(tmp_path / "lists"))
    assert_same_rows(stopwords_df, [("en", "of", 42), ("en", "של", 40)])
    assert (tmp_path / "lists" / "en.txt").read_text(encoding="utf-8") == "of\nשל\n"
    assert (tmp_path / "lists" / "..%2Fx.txt").read_text() == ""
    loaded_df = load_stopword_sets(spark, {"en": str(tmp_path / "lists" / "en.txt")})
    assert_same_rows(loaded_df.select("word"), [["of"], ["של"]])


def test_perplexity_matches_manual_calculation(spark, tmp_path):
    counts_df = create_pair_counts_df(
        spark, [("en", "a", "b", 1990, 3), ("en", "c", "d", 1990, 1)]
    )
    model = NextWordModel.fit(counts_df, str(tmp_path / "model"))
    eval_pairs = [
        ("a", "b", 1990, 2),
        ("a", "d", 1990, 1),
        ("x", "b", 1990, 1),
        ("a", "x", 1990, 5),
    ]
    rows = [("en", *row) for row in eval_pairs] + [("he", "a", "b", 1990, 7)]
    likelihood = (2.25 / 3 + 0.25 * 0.5) ** 2 * (0.25 * 0.5) * 0.5
    expected = [
        ("en", 1990, 9, 2, 5, likelihood**-0.25, 2.0),
        ("he", 1990, 7, 0, 7, None, None),
    ]
    assert_same_rows(
        model.perplexity(create_pair_counts_df(spark, rows, BY_DECADE)), expected
    )
