"""Test language identification on held-out texts and against a reference n-gram model."""

import math
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from pairstats.llm.language import (
    LanguageModel,
    identify_languages,
    predicted_languages,
)
from tests.llm.support import (
    SYLLABLES,
    documents,
    collect_by_doc_id,
    generate_text,
    read_table_rows,
    create_documents_df,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, generate_text(rng, 200, lang), lang, None)
        for lang in SYLLABLES
        for _ in range(10)
    ]
    edge_case_rows = [
        (None, None, "aa", None),
        (1, "", "bb", None),
        (2, "unlabelled", None, None),
    ]
    return LanguageModel.train(create_documents_df(spark, rows + edge_case_rows))


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    languages = [*SYLLABLES] * 20
    predictions = identify_languages(
        documents(spark, [generate_text(rng, 6, lang) for lang in languages]), model
    )
    assert collect_by_doc_id(predictions, "lang_pred") == languages
    assert all(0.8 < score <= 1 for score in collect_by_doc_id(predictions, "score"))


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(
        documents(spark, [None, "", " \n", "12 + 3", "́"]), model
    )
    assert set(predictions.select("lang_pred", "score").collect()) == {("und", 0.0)}


def test_unknown_script_scores_low(model):
    assert model.predict(["καλημέρα σε όλους"])[0]["score"].as_py() < 0.2


def test_long_text_is_not_truncated(model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 40_000, 'bb')}"
    assert model.predict([text])[0]["lang_pred"].as_py() == "bb"


def test_scores_are_independent_of_batching_and_window_size(model, monkeypatch):
    rng = random.Random(4)
    texts = [
        generate_text(rng, n, "aa") + generate_text(rng, n, "bb") + "xq"
        for n in range(12)
    ] + ["", "K"]
    unbatched_scores = [model.predict([text])[0]["score"].as_py() for text in texts]
    monkeypatch.setattr("pairstats.llm.language._WINDOW", 7)
    assert model.predict(texts).field("score").to_pylist() == pytest.approx(
        unbatched_scores, rel=1e-4
    )


def plain_buckets(text):
    """Yield the hash bucket of each character 1- to 4-gram, with words padded at both ends."""
    for word in text.lower().split():
        code_points = [0, *map(ord, word), 0]
        ngrams = (
            code_points[i : i + n]
            for n in (1, 2, 3, 4)
            for i in range(len(code_points) - n + 1)
        )
        for ngram in filter(any, ngrams):
            yield reduce(
                lambda acc, code_point: (acc + code_point) * 0x9E3779B1 % 2**32,
                ngram,
                1,
            ) >> 15


def test_predictions_match_reference_naive_bayes(spark):
    rng = random.Random(5)

    def generate_random_string(size, weights=None):
        return "".join(rng.choices("abcÄж ", weights, k=size))

    char_weights = {
        "x": [3, 2, 2, 1, 1, 2],
        "y": [2, 3, 2, 1, 1, 2],
        "z": [2, 2, 2, 2, 1, 2],
    }
    train_rows = [
        (generate_random_string(150, char_weights[lang]), lang) for lang in "xxxyyz"
    ]
    counts = {lang: Counter() for lang in char_weights}
    for train_text, lang in train_rows:
        counts[lang].update(plain_buckets(train_text))
    test_texts = [f"a{generate_random_string(size)}" for size in range(40)]
    expected = []
    for buckets in map(list, map(plain_buckets, test_texts)):
        known_buckets = [
            b
            for b in buckets
            if any(b in lang_counts for lang_counts in counts.values())
        ]
        class_scores = {
            lang: "xxxyyz".count(lang)
            * math.prod(
                ((lang_counts[b] + 0.1) / (lang_counts.total() + 13_107.3)) ** 0.25
                for b in known_buckets
            )
            for lang, lang_counts in counts.items()
        }
        best_lang = max(class_scores, key=class_scores.get)
        score = (
            class_scores[best_lang]
            / sum(class_scores.values())
            * len(known_buckets)
            / len(buckets)
        )
        expected.append(
            {"lang_pred": best_lang, "score": pytest.approx(score, rel=1e-3)}
        )
    model = LanguageModel.train(
        create_documents_df(spark, [(0, *row, None) for row in train_rows])
    )
    assert model.predict(test_texts).to_pylist() == expected


def test_model_size_is_bounded_with_many_languages(spark):
    rng = random.Random(6)
    texts = {
        f"l{n}": "".join(rng.choices("abcdefghijklmnop", k=40)) for n in range(300)
    }
    model = LanguageModel.train(
        create_documents_df(spark, [(0, texts[lang], lang, None) for lang in texts])
    )
    assert model.weights.nbytes <= 128 << 20
    assert model.predict([*texts.values()]).field("lang_pred").to_pylist() == [*texts]


def test_prediction_matches_hand_computed_score(spark):
    # "a" has the n-grams "a", " a", "a " and " a ", and "b" likewise.
    docs = create_documents_df(
        spark, [(0, "A a, a", "x", None), (1, "a b b", "y", None)]
    )
    odds = (3 + 0.1) / (1 + 0.1)
    prediction = LanguageModel.train(docs).predict(["a"])[0].as_py()
    assert prediction == {
        "lang_pred": "x",
        "score": pytest.approx(odds / (odds + 1), rel=1e-4),
    }


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = create_documents_df(spark, [(0, "same", "y", None), (1, "same", "x", None)])
    tied_model = LanguageModel.train(docs)
    empty_model = LanguageModel.train(docs.limit(0))
    assert tied_model.predict(["same"]).to_pylist() == [
        {"lang_pred": "x", "score": 0.5}
    ]
    assert (
        collect_by_doc_id(identify_languages(docs, empty_model), "lang_pred")
        == ["und"] * 2
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir)}
    predictions = predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.95
    )


def test_query_does_not_train_on_held_out_documents(spark, tmp_path):
    spark.range(40).selectExpr(
        "id AS doc_id",
        "if(crc32(string(id)) % 5 = 0, 'hidden', 'shown') AS lang",
        "lang AS text",
    ).write.parquet(str(tmp_path / "documents.parquet"))
    predictions = predicted_languages(spark, str(tmp_path)).select(
        "held_out", "lang_pred"
    )
    assert set(predictions.collect()) == {(True, "shown"), (False, "shown")}
