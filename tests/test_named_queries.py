"""Tests that named queries handle edge-case rows and match their reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from pairstats.catalog import get_all_queries, has_sql, build_query_sql
from tests.support import LOW_THRESHOLD_CONF, assert_matches_sql, session_settings

QUERIES_WITH_SQL = [name for name in get_all_queries() if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in get_all_queries() if not has_sql(name)]

# Together, these queries cover every code path specific to very large inputs.
SIZE_DEPENDENT_QUERIES = [
    "corpus_perplexity",
    "corpus_profile",
    "llr_job",
    "measure_rank_agreement",
    "next_word_model",
    "resume_stopped_runs",
    "similar_words",
    "stream_daily_intake",
    "top_pairs_custom_stopwords",
    "word_context_drift",
    "word_graph_clustering",
]


def is_text(value):
    return np.asarray(value).dtype.kind == "U"


def check(spark, data_dir, name):
    result_df = get_all_queries()[name](spark, data_dir)
    if has_sql(name):
        assert_matches_sql(result_df, data_dir, build_query_sql(name))
        return
    rows = result_df.collect()
    assert len(set(map(repr, rows))) == len(rows) > 0
    numeric_values = [value for row in rows for value in row if not is_text(value)]
    assert all(
        value is not None and np.isfinite(value).all() for value in numeric_values
    )


def check_side_by_side(request, spark, data_dir):
    """Run the query checks for all selected tests that use the requesting fixture.

    The checks run concurrently because each spends most of its time waiting for Spark.
    """
    items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        query_names = [item.callspec.params["name"] for item in items]
        return {name: pool.submit(check, spark, data_dir, name) for name in query_names}


@pytest.fixture(scope="module")
def usual_checks(request, spark, odd_dir):
    return check_side_by_side(request, spark, odd_dir)


@pytest.fixture(scope="module")
def tight_checks(request, spark, odd_dir):
    with session_settings(spark, LOW_THRESHOLD_CONF):
        return check_side_by_side(request, spark, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_distinct_rows_with_finite_non_null_values(
    usual_checks, name
):
    usual_checks[name].result()
