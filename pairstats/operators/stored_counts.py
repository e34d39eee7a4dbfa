"""Joins between stored stages, using the stored totals without recomputing them.

Stored counts may come from another tool or a corrupted run, so totals can be missing, negative or
duplicated. Totals are never shared across runs.
"""

from pyspark.sql import DataFrame

from pairstats.functions.association import log_likelihood
from pairstats.operators.columns import aggregate
from pairstats.operators.skew import estimate_key_sizes, lookup_join, salted_join
from pairstats.sources.scratch import materialize

BY_RUN = ("run_id", "lang", "decade")


def deduplicate_totals(totals: DataFrame) -> DataFrame:
    """Deduplicate C1, C2 or N rows, keeping the highest ``line_id`` if that column exists."""
    if "line_id" not in totals.columns:
        return totals
    latest = aggregate(
        totals,
        [*BY_RUN, "tag", "p1", "p2"],
        "max(line_id) AS line_id",
        "max_by(count, line_id) AS count",
    )
    return latest.selectExpr(*totals.columns)


def select_stored_pairs(counts: DataFrame) -> DataFrame:
    """Select the C12 rows of a tagged table as ``w1``, ``w2`` and ``c12``, keeping duplicates."""
    pairs = counts.filter("tag = 'C12'").drop("tag")
    return pairs.withColumnsRenamed({"p1": "w1", "p2": "w2", "count": "c12"})


def get_stored_decade_totals(counts: DataFrame) -> DataFrame:
    """Materialize a small table with one total ``n`` per run, language and decade."""
    return materialize(
        deduplicate_totals(counts.filter("tag = 'N'")).selectExpr(*BY_RUN, "count AS n")
    )


def match_word_totals(pairs: DataFrame, counts: DataFrame, position: int) -> DataFrame:
    """Left join ``c1`` (position 1) or ``c2`` (position 2) onto the pairs; null if missing."""
    word_col = f"w{position}"
    total_col = f"c{position}"
    deduplicated = deduplicate_totals(counts.filter(f"tag = 'C{position}'"))
    totals = deduplicated.selectExpr(
        *BY_RUN, f"p1 AS {word_col}", f"count AS {total_col}"
    )
    join_keys = [*BY_RUN, word_col]
    key_sizes = estimate_key_sizes(
        pairs, join_keys, "line_id" if "line_id" in pairs.columns else None
    )
    return salted_join(pairs, totals, join_keys, "left", key_sizes)


def match_decade_totals(pairs: DataFrame, decade_totals: DataFrame) -> DataFrame:
    """Left join the decade total ``n`` onto the pairs; null if missing."""
    return lookup_join(pairs, decade_totals, BY_RUN, "left")


def join_first_word(counts: DataFrame) -> DataFrame:
    """Join first-word totals ``c1`` to stored pairs, dropping missing or negative totals."""
    return match_word_totals(select_stored_pairs(counts), counts, 1).filter("c1 >= 0")


def join_second_word(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Join second-word totals ``c2`` to the pairs, dropping missing or negative totals."""
    return match_word_totals(pairs, counts, 2).filter("c2 >= 0")


def scoring_counters(pairs: DataFrame, decade_totals: DataFrame) -> DataFrame:
    """Count decade totals, and pairs with and without a positive total, per run and language."""
    combined = decade_totals.selectExpr(*BY_RUN, "n", "0 AS pairs").union(
        pairs.selectExpr(*BY_RUN, "NULL", "1")
    )
    return aggregate(
        aggregate(combined, BY_RUN, "max(n) AS n", "sum(pairs) AS pairs"),
        ["run_id", "lang"],
        "count(n) AS n_loaded",
        "sum(if(n > 0, pairs, 0)) AS pairs_with_n",
        "sum(if(n > 0, 0, pairs)) AS pairs_missing_n",
    )


def score_matched(matched: DataFrame) -> DataFrame:
    """Filter the output of :func:`match_decade_totals` to positive totals and add ``llr``."""
    return matched.filter("n > 0").withColumn("llr", log_likelihood())
