"""Fast previews of the score distribution, and of the top-k lists without scoring every pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, PAIR, count_pairs
from pairstats.operators.ranking import DEFAULT_TOP_K, top_pairs
from pairstats.operators.top_lists import find_top_k_candidates
from pairstats.sources.scratch import materialize


def score_quantiles(
    scored_df: DataFrame,
    per_mille: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate score quantiles per decade, with a relative rank error of at most 1 / ``accuracy``."""
    probabilities = ", ".join(f"{level / 1000}D" for level in per_mille)
    quantiles_df = aggregate(
        scored_df,
        BY_DECADE,
        "count(*) AS pairs",
        f"percentile_approx(llr, array({probabilities}), {accuracy}) AS estimates",
    )
    levels_expr = f"array({', '.join(map(str, per_mille))})"
    exploded_df = quantiles_df.selectExpr(
        "*", "posexplode(estimates) AS (place, llr_estimate)"
    )
    return exploded_df.selectExpr(
        *BY_DECADE, f"{levels_expr}[place] AS per_mille", "pairs", "llr_estimate"
    )


def preview_top_pairs(records_df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Compute the top-k lists from one aggregation, scoring only pairs that a bound cannot prune.

    Unlike the full job, this neither reshuffles the pairs nor stores their scores. The bound is
    exact, so the lists and their scores are too.
    """
    pairs_df = materialize(count_pairs(records_df, BY_DECADE))
    ranked_df = top_pairs(
        find_top_k_candidates(pairs_df, list(BY_DECADE), k), BY_DECADE, k
    )
    return ranked_df.selectExpr(*BY_DECADE, *PAIR, "llr AS llr_estimate")


@query
def approx_llr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each decade's score distribution to help choose a threshold."""
    return score_quantiles(Corpus(spark, data_dir).decade_scores())


@query
def approx_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the top-k lists by scoring only the candidate pairs."""
    return preview_top_pairs(Corpus(spark, data_dir).kept_rows())
