"""Yearly pair frequency time series, with trend, burst and change point detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.association import (
    round_score,
    exact_product_sql,
    log_likelihood,
)
from pairstats.functions.periods import count_distinct_years_sql
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, BY_LANG, PAIR, count_pairs
from pairstats.operators.ranking import DEFAULT_TOP_K, top_k
from pairstats.operators.skew import join_summary
from pairstats.operators.top_lists import rank_counts
from pairstats.sources.scratch import materialize

_SERIES_KEYS = ["lang", *PAIR]
_YEAR_KEYS = ["lang", "pub_year"]
_PAIR_WINDOW_SPEC = "PARTITION BY w2, w1, lang ORDER BY pub_year"
_LANG_WINDOW_SPEC = "PARTITION BY lang ORDER BY pub_year"


def compute_year_totals(df: DataFrame) -> DataFrame:
    """Sum occurrences by language and year as ``total``."""
    return aggregate(df, _YEAR_KEYS, "sum(occurrences) AS total")


def build_frequency_series(
    bigrams: DataFrame, smoothing: int = 3, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Build gap-filled yearly frequencies per million for pairs in any decade's top k."""
    ranked = rank_counts(materialize(count_pairs(bigrams, BY_DECADE)), BY_DECADE, k)
    # Small enough to broadcast: at most k pairs per language and decade.
    top_pairs = broadcast(ranked.selectExpr(*_SERIES_KEYS, "true AS listed").distinct())
    # Other pairs only contribute to the totals, so null out their words to aggregate them together.
    masked = bigrams.join(top_pairs, _SERIES_KEYS, "left").selectExpr(
        *_YEAR_KEYS,
        "occurrences",
        *(f"if(listed, {word}, NULL) AS {word}" for word in PAIR),
    )
    yearly_counts = materialize(
        aggregate(masked, [*_YEAR_KEYS, *PAIR], "sum(occurrences) AS occurrences")
    )
    histories = aggregate(
        yearly_counts.filter("w1 IS NOT NULL"),
        _SERIES_KEYS,
        "sequence(min(pub_year), max(pub_year)) AS span",
        "map_from_entries(collect_list(struct(pub_year, occurrences))) AS counts",
    )
    smoothing_window = f"{_PAIR_WINDOW_SPEC} RANGE BETWEEN {smoothing} PRECEDING AND {smoothing} FOLLOWING"
    return (
        histories.selectExpr(*_SERIES_KEYS, "counts", "explode(span) AS pub_year")
        .selectExpr(
            *_SERIES_KEYS, "pub_year", "ifnull(counts[pub_year], 0) AS occurrences"
        )
        .transform(join_summary, compute_year_totals(yearly_counts), _YEAR_KEYS)
        .selectExpr(
            *_SERIES_KEYS,
            "pub_year",
            "occurrences",
            "1e6 * occurrences / total AS per_million",
        )
        .selectExpr("*", f"avg(per_million) OVER ({smoothing_window}) AS smoothed")
    )


def compute_trend_slopes(bigrams: DataFrame, min_years: int = 5) -> DataFrame:
    """Fit a linear trend to each pair's frequency per million, weighting years by their totals.

    With these weights, the slope can be derived from the difference between the pair's mean year
    and its language's mean year. This takes only a few sums per pair, so no yearly series is built.
    """
    lang_window = "OVER (PARTITION BY lang)"
    mean_year_expr = (
        f"sum(double(total) * pub_year) {lang_window} / sum(total) {lang_window}"
    )
    lang_stats = aggregate(
        compute_year_totals(bigrams).selectExpr("*", f"{mean_year_expr} AS centre"),
        BY_LANG,
        "max(centre) AS centre",
        "sum(total * pow(pub_year - centre, 2)) AS variation",
    )
    slopes = aggregate(
        join_summary(bigrams, lang_stats, BY_LANG),
        _SERIES_KEYS,
        f"{count_distinct_years_sql('pub_year')} AS years",
        "sum(occurrences) AS occurrences",
        "try_divide(1e6 * sum(occurrences * (pub_year - centre)), max(variation)) AS slope",
    )
    return slopes.filter(f"years >= {min_years}")


def detect_burst_years(
    bigrams: DataFrame,
    min_lift: int = 5,
    min_count: int = 20,
    min_years: int = 3,
    lookback_years: int = 10,
) -> DataFrame:
    """Find the years in which a pair's frequency is at least ``min_lift`` times its baseline.

    The baseline covers the preceding ``lookback_years``. The pair must occur at least ``min_count``
    times in the burst year and appear in at least ``min_years`` of the baseline years.
    """
    yearly_counts = count_pairs(bigrams, _YEAR_KEYS)
    lookback_frame = f"RANGE BETWEEN {lookback_years} PRECEDING AND 1 PRECEDING"
    totals = compute_year_totals(bigrams).selectExpr(
        "*", f"sum(total) OVER ({_LANG_WINDOW_SPEC} {lookback_frame}) AS total_before"
    )
    candidates = yearly_counts.selectExpr(
        "*",
        f"sum(c12) OVER ({_PAIR_WINDOW_SPEC} {lookback_frame}) AS baseline",
        f"count(*) OVER ({_PAIR_WINDOW_SPEC} {lookback_frame}) AS years",
    ).filter(f"c12 >= {min_count} AND years >= {min_years}")
    numerator = exact_product_sql("c12", "total_before")
    denominator = exact_product_sql("baseline", "total")
    bursts = join_summary(candidates, totals, _YEAR_KEYS).filter(
        f"{numerator} >= {min_lift} * {denominator}"
    )
    lift_expr = "(c12 / total) / (baseline / total_before) AS lift"
    return bursts.selectExpr(
        *_SERIES_KEYS, "pub_year", "c12 AS occurrences", "baseline", lift_expr
    )


def detect_change_points(bigrams: DataFrame, min_years: int = 10) -> DataFrame:
    """Find the year that best splits each pair's series into two rates, by log-likelihood ratio."""
    totals = compute_year_totals(bigrams).selectExpr(
        *_YEAR_KEYS, "total", f"sum(total) OVER ({_LANG_WINDOW_SPEC}) AS through"
    )
    full_window = f"OVER ({_PAIR_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    splits = (
        join_summary(count_pairs(bigrams, _YEAR_KEYS), totals, _YEAR_KEYS)
        .selectExpr(
            *_SERIES_KEYS,
            "pub_year",
            f"count(*) {full_window} AS years",
            f"sum(c12) OVER ({_PAIR_WINDOW_SPEC}) - c12 AS count_before",
            f"sum(c12) {full_window} AS count_in_span",
            f"through - total - min(through - total) {full_window} AS total_before",
            f"max(through) {full_window} - min(through - total) {full_window} AS total_in_span",
        )
        .filter(f"years >= {min_years} AND count_before > 0")
        .withColumn(
            "llr",
            log_likelihood(
                "count_before", "total_before", "count_in_span", "total_in_span"
            ),
        )
    )
    return top_k(
        splits, _SERIES_KEYS, [round_score("llr").desc(), "pub_year"], 1
    ).selectExpr(
        *_SERIES_KEYS,
        "pub_year AS change_year",
        "llr",
        "count_before / total_before AS rate_before",
        "(count_in_span - count_before) / (total_in_span - total_before) AS rate_after",
    )


@query
def pair_frequency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled, smoothed yearly frequency series for pairs in any decade's top list."""
    return build_frequency_series(Corpus(spark, data_dir).kept_rows())


@query
def pair_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-term frequency trend of every pair with at least five years of history."""
    return compute_trend_slopes(Corpus(spark, data_dir).kept_rows())


@query
def pair_burst_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years in which an established pair's frequency spikes above its baseline."""
    return detect_burst_years(Corpus(spark, data_dir).kept_rows())


@query
def pair_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most significant frequency change point of each pair with enough history."""
    return detect_change_points(Corpus(spark, data_dir).kept_rows())
