"""Tests for all operators and stages on nulls, duplicates, column collisions and empty tables."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import create_map, lit

from corpus_pipeline import STAGES
from pairstats.llm.bpe import Vocabulary, encode
from pairstats.llm.context_trees import ContextTreeModel
from pairstats.llm.language import LanguageModel, identify_languages
from pairstats.llm.likelihood import UnigramModel, score_documents
from pairstats.llm.mixing import compute_capped_weights, mix_sources
from pairstats.llm.near_duplicates import link_near_duplicates
from pairstats.llm.periodic import collapse_runs
from pairstats.llm.pii import find_personal_data
from pairstats.llm.quality import predict_quality, train_quality_model, with_statistics
from pairstats.llm.repeats import remove_repeats
from pairstats.llm.secret_scan import find_secrets
from pairstats.llm.sharding import assign_shards, build_uniform_tree
from pairstats.sources.scratch import materialize
from tests.llm.support import generate_text, create_documents_df

INTERNAL_COLUMN_NAMES = (
    "row key lot id copies _word data count number stream features _result a.b".split()
)
OUTPUT_COLUMN_NAMES = "score lang_pred SPANS kept ids shard slot position class_id n_links n_words".split()


def judged(docs):
    stats_df = with_statistics(docs)
    model = train_quality_model(stats_df, docs.selectExpr("doc_id", "1 AS quality"))
    return predict_quality(stats_df, model)


def scored(docs):
    return score_documents(docs, UnigramModel.train(docs), ContextTreeModel.train(docs))


OPERATORS = {
    "languages": lambda docs: identify_languages(docs, LanguageModel.train(docs)),
    "spans_of_personal_data": find_personal_data,
    "mixture": lambda docs: mix_sources(docs, compute_capped_weights(docs)),
    "repeats": remove_repeats,
    "secrets": find_secrets,
    "tokens": lambda docs: encode(docs, Vocabulary.load()),
    "quality": judged,
    "shards": lambda docs: assign_shards(docs, build_uniform_tree(2, 2, 2)),
    "links": link_near_duplicates,
    "runs": collapse_runs,
    "likelihood": scored,
}
STEPS = OPERATORS | {
    name: lambda docs, stage=stage: stage(docs.sparkSession, docs, "unused")
    for name, stage in STAGES
}

# The email address is synthetic test data.
TEXT = generate_text(random.Random(1), 100) + " kim@example.org"
ROWS = [
    (1, TEXT, "aa", "web"),
    (1, TEXT, "aa", "web"),
    (2, TEXT, None, None),
    (3, None, "aa", "web"),
    (4, "", "aa", "books"),
    (None, generate_text(random.Random(2), 60_000), "aa", "web"),
    (None, None, None, None),
]
EXPECTED_ROW_COUNTS = {"language_id": 4, "near_duplicates": 3}


@pytest.fixture(scope="module")
def odd_docs(spark):
    extra_columns = {
        name: create_map(lit(1), lit(name))
        for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    }
    return materialize(create_documents_df(spark, ROWS).withColumns(extra_columns))


@pytest.fixture(scope="module")
def outcomes(odd_docs):
    """Run all steps concurrently on the full and empty tables; return (schema, rows) futures."""

    def run_step(step, docs):
        result_df = step(docs)
        return result_df.dtypes, result_df.collect()

    empty_df = materialize(odd_docs.limit(0))
    with ThreadPoolExecutor(4) as pool:
        return {
            name: [pool.submit(run_step, step, docs) for docs in (odd_docs, empty_df)]
            for name, step in STEPS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(outcomes, name):
    schema, rows = outcomes[name][0].result()
    assert len({column.lower() for column, _ in schema}) == len(schema)
    assert Counter(row[:4] for row in rows) == Counter(ROWS)
    assert all(
        row[column] == {1: column} for row in rows for column in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("name", [name for name, _ in STAGES])
def test_stage_preserves_input_schema(outcomes, odd_docs, name):
    schema, rows = outcomes[name][0].result()
    assert len(rows) == EXPECTED_ROW_COUNTS.get(name, len(ROWS))
    expected_schema = dict(odd_docs.dtypes) | (
        {"position": "bigint"} if name == "source_mixing" else {}
    )
    assert schema == [*expected_schema.items()] or name == STAGES[-1][0]


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_empty_result_with_same_schema(outcomes, name):
    full_result, empty_result = (future.result() for future in outcomes[name])
    assert empty_result == (full_result[0], [])
