"""Aggregate occurrences into pair counts, word totals and group totals.

A *group* is the set of rows within which pairs are compared, identified by its key columns. The
input is shuffled once to compute pair counts; all totals are derived from those counts.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from pairstats.operators.columns import aggregate
from pairstats.operators.records import IS_PARSED, with_record_fields
from pairstats.operators.stopwords import HAS_STOPWORD, Stopwords
from pairstats.sources.scratch import materialize

BY_LANG = ("lang",)
BY_DECADE = ("lang", "decade")
PAIR = ("w1", "w2")


def count_pairs(df: DataFrame, group_cols: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Sum ``occurrences`` as ``c12`` per group and pair, along with any extra aggregates."""
    return aggregate(df, [*group_cols, *PAIR], "sum(occurrences) AS c12", *agg_exprs)


def group_totals(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the total count ``n`` and the number of ``pairs`` for each group."""
    return aggregate(pairs, group_cols, "sum(c12) AS n", "count(*) AS pairs")


def word_totals(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``c1``, ``c2`` and distinct neighbor counts on each side, per group and ``word``."""
    exploded = pairs.selectExpr(
        *group_cols, "c12", "posexplode(array(w1, w2)) AS (_side, word)"
    )
    return aggregate(
        exploded,
        [*group_cols, "word"],
        "sum(if(_side = 0, c12, 0)) AS c1",
        "sum(if(_side = 1, c12, 0)) AS c2",
        "count_if(_side = 0) AS followers",
        "count_if(_side = 1) AS leaders",
    )


def tagged_counts(pairs: DataFrame, group_cols: Sequence[str] = BY_DECADE) -> DataFrame:
    """Return pair counts and totals in long format: group columns, ``tag, p1, p2, count``."""
    null_sql = "string(NULL)"

    def tag_counts(
        tag: str, counts: DataFrame, p1: str = null_sql, p2: str = null_sql
    ) -> DataFrame:
        return counts.selectExpr(
            *group_cols, f"'{tag}' AS tag", f"{p1} AS p1", f"{p2} AS p2", "c12 AS count"
        )

    def sum_counts(counts: DataFrame, *word_cols: str) -> DataFrame:
        return aggregate(counts, [*group_cols, *word_cols], "sum(c12) AS c12")

    # Spark reuses the w1 shuffle for the group totals, which saves a scan.
    w1_totals = sum_counts(pairs, "w1")
    tagged_dfs = [
        tag_counts("C12", pairs, "w1", "w2"),
        tag_counts("C1", w1_totals, "w1"),
        tag_counts("C2", sum_counts(pairs, "w2"), "w2"),
        tag_counts("N", sum_counts(w1_totals)),
    ]
    return reduce(DataFrame.union, tagged_dfs)


def tally_records(
    records: DataFrame, stopwords: Stopwords, include_key: bool = False
) -> DataFrame:
    """Count raw records in one pass, including the dropped ones.

    ``outcome`` is ``kept`` for one row per language, decade and pair, with its ``c12`` and number
    of ``records``. The outcomes ``unparsed`` and ``stopword`` have one row per language. Because
    these counters are rows rather than accumulators, task retries never double-count.
    """
    df = with_record_fields(records, include_key).selectExpr(
        "lang",
        *(
            f"if({IS_PARSED}, {name}, NULL) AS {name}"
            for name in ("decade", *PAIR, "occurrences")
        ),
        "1L AS records",
    )
    if not stopwords.is_small:
        # Pre-aggregate to reduce the shuffle for the stopword join. Sum as decimal, so that a pair
        # that is later dropped can exceed 64 bits without causing an overflow.
        decimal_sum = "sum(cast(occurrences AS decimal(28, 0))) AS occurrences"
        df = materialize(
            aggregate(df, [*BY_DECADE, *PAIR], decimal_sum, "count(*) AS records")
        )
    outcome = (
        f"CASE WHEN w1 IS NULL THEN 'unparsed' WHEN {HAS_STOPWORD} THEN 'stopword' END"
    )
    classified = stopwords.flag(df).selectExpr(
        "*", f"ifnull({outcome}, 'kept') AS outcome"
    )
    masked = classified.selectExpr(
        "lang",
        "outcome",
        "records",
        *(
            f"if(outcome = 'kept', {name}, NULL) AS {name}"
            for name in ("decade", *PAIR)
        ),
        "if(outcome = 'kept', bigint(occurrences), NULL) AS occurrences",
    )
    return count_pairs(masked, [*BY_DECADE, "outcome"], "sum(records) AS records")


def select_kept_pairs(tally: DataFrame) -> DataFrame:
    """Select the pair counts from the output of :func:`tally_records`."""
    return tally.filter("outcome = 'kept'").selectExpr(*BY_DECADE, *PAIR, "c12")


def run_counters(tally: DataFrame, counts: DataFrame) -> DataFrame:
    """Return per-language run metrics: record counts by outcome and key counts after aggregation.

    ``counts`` is the :func:`tagged_counts` table derived from ``tally``.
    """
    record_metrics = aggregate(
        tally,
        BY_LANG,
        "sum(records) AS rows_read",
        *(
            f"sum(if(outcome = '{outcome}', records, 0)) AS rows_{outcome}"
            for outcome in ("unparsed", "stopword", "kept")
        ),
    ).selectExpr("*", "4 * rows_kept AS rows_emitted")
    decade_metrics = aggregate(
        counts,
        BY_DECADE,
        "count(*) AS keys",
        "count_if(tag = 'C12') AS pairs",
        "max(if(tag = 'N', count, NULL)) AS n",
    )
    key_metrics = aggregate(
        decade_metrics,
        BY_LANG,
        "sum(keys) AS keys_out",
        "count(n) AS n_groups",
        "sum(if(n > 0, pairs, 0)) AS pairs_with_n",
        "sum(if(n > 0, 0, pairs)) AS pairs_missing_n",
    )
    return record_metrics.join(key_metrics, "lang", "left").fillna(0)
