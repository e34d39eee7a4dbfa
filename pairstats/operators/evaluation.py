"""Evaluate how well a score separates positive and negative examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_LANG, PAIR
from pairstats.operators.ranking import with_running_total


def count_labels(labels: DataFrame) -> DataFrame:
    """Count the ``positives`` and ``negatives`` for each labeled pair."""
    return aggregate(
        labels.filter("is_phrase IS NOT NULL"),
        [*BY_LANG, *PAIR],
        "count_if(is_phrase) AS positives",
        "count_if(NOT is_phrase) AS negatives",
    )


def compute_roc_auc(
    label_counts: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Compute the exact ROC AUC per group; null unless the group contains both classes.

    Each row of ``label_counts`` holds counts of ``positives`` and ``negatives``. The AUC is the
    fraction of positive-negative pairs in which the positive scores higher, with ties counting
    half. It is computed from a running total of negatives, which avoids a cross join.
    """
    sum_exprs = ("sum(positives) AS positives", "sum(negatives) AS negatives")
    counts_by_score = aggregate(label_counts, [*group_cols, score_col], *sum_exprs)
    cumulative = with_running_total(
        counts_by_score, group_cols, [score_col], "negatives"
    )
    u_statistic = "sum(positives * (ahead + negatives / 2))"
    num_pairs = "double(sum(positives)) * sum(negatives)"
    return aggregate(
        cumulative,
        group_cols,
        *sum_exprs,
        f"try_divide({u_statistic}, {num_pairs}) AS auc",
    )
