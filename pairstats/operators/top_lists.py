"""Compute exact top-k lists from pair counts without shuffling the pairs of large groups.

Scoring every pair takes two shuffles, yet most pairs in a large group rank far below the top k.
The k-th best score among the most frequent pairs (the seeds) is a lower bound on the top-k scores.
Often no rarer pair can reach this score threshold, and the result is final. Otherwise the rarer
pairs are searched. A pair scores highest when its words occur only together, so a word's total
gives an upper bound on the score of all its pairs. Few words have a bound that reaches the
threshold, and only their pairs are scored, within their existing partitions.

The ``floor`` column holds the seed frequency threshold and ``bar`` holds the score threshold.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr, greatest, lit

from pairstats.functions.association import log_likelihood
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import word_totals
from pairstats.operators.ranking import DEFAULT_TOP_K, top_pairs
from pairstats.operators.scoring import GroupSizes, score_pairs
from pairstats.operators.skew import fits_broadcast, lookup_join
from pairstats.session import rows_per_slice
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import create_literal_df

# Computing score thresholds takes several small jobs, so only groups above this size benefit.
_MIN_SLICES_FOR_PRUNING = 8


def rank_counts(
    pairs: DataFrame, group_cols: Sequence[str], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` pairs per group of a stored count table, with totals, score and rank."""
    sizes = GroupSizes.measure(_frequency_thresholds(pairs, list(group_cols), k))
    is_large = sizes.largest > _MIN_SLICES_FOR_PRUNING * rows_per_slice(
        pairs.sparkSession
    )
    if is_large and sizes.are_few:
        return top_pairs(
            find_top_k_candidates(pairs, list(group_cols), k, sizes.totals),
            group_cols,
            k,
        )
    return top_pairs(score_pairs(pairs, group_cols, sizes), group_cols, k)


def find_top_k_candidates(
    pairs: DataFrame,
    group_cols: list[str],
    k: int,
    freq_thresholds: DataFrame | None = None,
) -> DataFrame:
    """Return a scored superset of each group's top ``k`` pairs. Assumes there are few groups.

    Pass the materialized result of :func:`_frequency_thresholds` as ``freq_thresholds`` to avoid
    an extra scan of the pairs.
    """
    columns = [*pairs.columns, "n", "c1", "c2", "llr"]
    words = materialize(
        word_totals(pairs, group_cols).select(*group_cols, "word", "c1", "c2")
    )
    freq_thresholds = freq_thresholds or materialize(
        _frequency_thresholds(pairs, group_cols, k)
    )
    freq_thresholds, all_groups = _to_local_relation(
        freq_thresholds.select(*group_cols, "n", "floor", "rarest")
    )
    seeds = _score_candidates(
        pairs.filter(_seed_pushdown_filter(all_groups, group_cols))
        .join(freq_thresholds, group_cols)
        .filter("c12 >= floor"),
        words.join(freq_thresholds, group_cols).filter("greatest(c1, c2) >= floor"),
        group_cols,
    )
    top_seeds = materialize(top_pairs(seeds, group_cols, k))
    score_thresholds, unresolved_groups = _to_local_relation(
        _find_unresolved_groups(top_seeds, words, group_cols, k)
    )
    if not unresolved_groups:
        return top_seeds.select(columns)

    upper_bound = greatest(
        *(log_likelihood(total_col, total_col, total_col) for total_col in ("c1", "c2"))
    )
    candidate_words = materialize(
        words.join(score_thresholds, group_cols).filter(upper_bound >= col("bar"))
    )
    rare_pairs = (
        pairs.filter(_group_pushdown_filter(unresolved_groups, group_cols))
        .join(score_thresholds, group_cols)
        .filter("c12 < floor")
    )
    rare_candidates = _score_candidates(rare_pairs, candidate_words, group_cols).filter(
        "llr >= bar"
    )
    return top_seeds.select(columns).union(rare_candidates.select(columns))


def _to_local_relation(group_stats: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Collect one row per group; return a broadcast copy that needs no rescan, and the rows."""
    rows = group_stats.collect()
    return (
        broadcast(
            create_literal_df(
                group_stats.sparkSession, rows, group_stats.schema.toDDL()
            )
        ),
        rows,
    )


def _group_pushdown_filter(groups: Sequence[Row], group_cols: list[str]) -> Column:
    """Build a predicate matching a superset of these groups' rows.

    Unlike a join, it can be pushed down to the scan.
    """
    return reduce(
        and_, (col(name).isin({row[name] for row in groups}) for name in group_cols)
    )


def _seed_pushdown_filter(
    freq_thresholds: Sequence[Row], group_cols: list[str]
) -> Column:
    """Build a pushdown predicate matching a superset of the pairs with ``c12 >= floor``."""
    predicate = lit(False)
    for threshold in sorted({row.floor for row in freq_thresholds}):
        groups = [row for row in freq_thresholds if row.floor == threshold]
        predicate |= (col("c12") >= threshold) & _group_pushdown_filter(
            groups, group_cols
        )
    return predicate


def _find_unresolved_groups(
    top_seeds: DataFrame, words: DataFrame, group_cols: list[str], k: int
) -> DataFrame:
    """Return the groups where a pair rarer than ``floor`` could reach ``bar``, with their ``n``.

    If such a pair is more frequent than chance, it scores less than two words that occur ``floor``
    times and only together. If it is rarer, its score is bounded by that of the most frequent first
    and second words with zero co-occurrences. Both bounds require ``max(c1) + max(c2) <= n``.
    """
    # Lower the threshold to absorb rounding error. Groups with fewer than k pairs get -inf.
    threshold_sql = (
        f"if(count(*) = {k}, min(llr) - 0.001 - 1e-12 * max(n), double('-inf')) AS bar"
    )
    score_thresholds = aggregate(
        top_seeds, [*group_cols, "n", "floor", "rarest"], threshold_sql
    ).filter("rarest < floor")
    max_totals = aggregate(words, group_cols, "max(c1) AS c1", "max(c2) AS c2")
    upper_bound = greatest(
        log_likelihood("floor", "floor", "floor"), log_likelihood(c12="0")
    )
    is_unresolved = expr("c1 > n - c2") | (upper_bound >= col("bar"))
    return (
        score_thresholds.join(max_totals, group_cols)
        .filter(is_unresolved)
        .select(*group_cols, "n", "floor", "bar")
    )


def _score_candidates(
    pairs: DataFrame, words: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Score the pairs whose words are both in ``words``. ``pairs`` must already include ``n``."""
    can_broadcast = fits_broadcast(words)
    joined = pairs
    for word_col, total_col in (("w1", "c1"), ("w2", "c2")):
        totals = words.selectExpr(*group_cols, f"word AS {word_col}", total_col)
        joined = lookup_join(
            joined,
            totals,
            [*group_cols, word_col],
            is_small=can_broadcast,
            stored=pairs,
        )
    return joined.withColumn("llr", log_likelihood())


def _frequency_thresholds(pairs: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    """Compute each group's ``n``, ``pairs``, ``rarest`` count and frequency threshold ``floor``.

    The threshold is a power of two that selects at least the most frequent 1% of the group's
    pairs, with that target clamped to between ``k`` and 100 * ``k`` pairs.
    """
    binned = pairs.selectExpr(
        *group_cols, "c12", "shiftleft(1L, length(bin(c12)) - 1) AS level"
    )
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    histogram = aggregate(
        binned,
        [*group_cols, "level"],
        "count(*) AS pairs",
        "sum(c12) AS n",
        "min(c12) AS rarest",
    )
    seed_target_sql = (
        f"greatest({k}, least({100 * k}, sum(pairs) OVER ({partition_by}) / 100))"
    )
    flagged_bins = histogram.selectExpr(
        "*",
        f"sum(pairs) OVER ({partition_by} ORDER BY level DESC) >= {seed_target_sql} AS is_enough",
    )
    return aggregate(
        flagged_bins,
        group_cols,
        "sum(n) AS n",
        "sum(pairs) AS pairs",
        "min(rarest) AS rarest",
        "max(if(is_enough, level, 1)) AS floor",
    )
