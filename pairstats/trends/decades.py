"""Track pairs across decades: rank changes and streaks of statistical significance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, struct

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.association import round_score
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, PAIR
from pairstats.operators.ranking import DEFAULT_TOP_K, top_k
from pairstats.operators.scoring import score_pairs, filter_significant_pairs
from pairstats.operators.skew import join_summary
from pairstats.sources.scratch import materialize
from pairstats.trends.contrasts import (
    EXPLODE_CURRENT_AND_PREVIOUS_DECADE,
    get_consecutive_decade_totals,
)


def compute_rank_changes(pair_counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the exact current and previous ranks of pairs in the top k of either decade."""
    keys = [*BY_DECADE, *PAIR]
    sort_key = struct((0 - round_score("llr")).alias("negated_score"), *PAIR).alias(
        "place"
    )
    scored = materialize(
        score_pairs(pair_counts, BY_DECADE).select(*BY_DECADE, sort_key)
    )
    # Small enough to broadcast: at most 3k pairs per language and decade.
    candidate_keys = top_k(scored, BY_DECADE, ["place"], k).selectExpr(
        "lang",
        "explode(array(decade - 10, decade, decade + 10)) AS decade",
        "place.w1",
        "place.w2",
    )
    marked = scored.select("*", "place.w1", "place.w2").join(
        broadcast(candidate_keys), keys, "left_semi"
    )
    ranked = _rank_marked_pairs(scored, marked, 3 * k)
    exploded = ranked.selectExpr(
        "lang", *PAIR, "position", EXPLODE_CURRENT_AND_PREVIOUS_DECADE
    )
    rank_changes = aggregate(
        join_summary(exploded, get_consecutive_decade_totals(pair_counts), BY_DECADE),
        keys,
        "max(position) FILTER (WHERE is_now) AS rank",
        "max(position) FILTER (WHERE NOT is_now) AS previous_rank",
    ).filter(f"least(rank, previous_rank) <= {k}")
    status_expr = f"if(rank <= {k}, if(previous_rank <= {k}, 'stayed', 'entered'), 'left') AS status"
    return rank_changes.selectExpr("*", status_expr)


def _rank_marked_pairs(
    scored: DataFrame, marked: DataFrame, max_marked: int
) -> DataFrame:
    """Rank a small set of marked pairs per decade by ``place``, without sorting all pairs.

    The marked pairs act as bucket boundaries. A binary search assigns every pair to a bucket
    (``passed``), and the cumulative bucket counts give the rank (``position``).
    """
    boundaries = materialize(
        aggregate(marked, BY_DECADE, "sort_array(collect_list(place)) AS marks")
    )
    bucketed = join_summary(scored, boundaries, BY_DECADE).selectExpr(
        "*", "0 AS passed"
    )
    for step in (1 << bit for bit in reversed(range(max_marked.bit_length()))):
        search_expr = (
            f"if(get(marks, passed + {step - 1}) < place, passed + {step}, passed)"
        )
        bucketed = bucketed.withColumn("passed", expr(search_expr))
    bucket_counts = aggregate(bucketed, [*BY_DECADE, "passed"], "count(*) AS pairs")
    position_expr = (
        "sum(pairs) OVER (PARTITION BY lang, decade ORDER BY passed) AS position"
    )
    word_exprs = (f"marks[passed].{word} AS {word}" for word in PAIR)
    bounded_buckets = join_summary(bucket_counts, boundaries, BY_DECADE).filter(
        "passed < size(marks)"
    )
    return bounded_buckets.selectExpr(*BY_DECADE, *word_exprs, position_expr)


def find_strong_streaks(scored: DataFrame) -> DataFrame:
    """Find the runs of consecutive decades in which each pair is significant, with their peaks."""
    # Gaps and islands: decade - 10 * row_number is constant within a streak, so it serves as its ID.
    streak_id_expr = (
        "decade - 10 * row_number() OVER (PARTITION BY w2, w1, lang ORDER BY decade)"
    )
    with_streak_id = filter_significant_pairs(scored).selectExpr(
        "*", f"{streak_id_expr} AS stretch"
    )
    streaks = aggregate(
        with_streak_id.withColumn("score", round_score("llr")),
        ["lang", *PAIR, "stretch"],
        "min(decade) AS first_decade",
        "max(decade) AS last_decade",
        "sum(c12) AS occurrences",
        "max_by(decade, struct(score, -decade)) AS peak_decade",
        "max_by(llr, struct(score, -decade)) AS peak_llr",
    )
    return streaks.drop("stretch")


@query
def top_pair_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs that enter, leave or move within the top list between consecutive decades."""
    return compute_rank_changes(Corpus(spark, data_dir).decade_counts())


@query
def pair_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the runs of consecutive decades in which each pair is significant."""
    return find_strong_streaks(Corpus(spark, data_dir).decade_scores())
