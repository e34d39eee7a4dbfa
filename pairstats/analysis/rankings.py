"""Top-k ranking variants: other periods, normalized spellings, minimum support and word chains."""

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.association import round_score
from pairstats.functions.periods import count_distinct_years_sql
from pairstats.functions.text import normalize_word
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, PAIR, count_pairs
from pairstats.operators.ranking import DEFAULT_TOP_K, top_k, top_pairs
from pairstats.operators.scoring import score_pairs, filter_significant_pairs
from pairstats.operators.skew import join_summary
from pairstats.operators.stopwords import Stopwords
from pairstats.operators.top_lists import rank_counts
from pairstats.sources.scratch import materialize


def rank_by_period(yearly_counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top-k pairs per year, per century and overall, from materialized yearly counts.

    The largest group determines how many scans are needed to rank a table. Years account for most
    rows but have much smaller groups, so they are ranked separately from the longer periods.
    """
    group_cols = ["lang", "grain", "period_start"]
    years = yearly_counts.selectExpr(
        "lang", "'year' AS grain", "pub_year AS period_start", *PAIR, "c12"
    )
    longer_periods = yearly_counts.selectExpr(
        "*",
        "stack(2, 'century', pub_year - pub_year % 100, 'all', 0) AS (grain, period_start)",
    )
    period_counts = materialize(
        aggregate(longer_periods, [*group_cols, *PAIR], "sum(c12) AS c12")
    )
    ranked = rank_counts(years, group_cols, k).unionByName(
        rank_counts(period_counts, group_cols, k)
    )
    return ranked.selectExpr(*group_cols, "rank", *PAIR, "c12", "llr")


def rank_over_windows(
    pairs: DataFrame, radius: int = 1, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top-k pairs for each decade with data, including ``radius`` decades per side."""
    window_centers_expr = f"explode(sequence(decade - {10 * radius}, decade + {10 * radius}, 10)) AS decade"
    decades = pairs.select(*BY_DECADE).distinct()
    exploded = pairs.selectExpr(
        "lang", window_centers_expr, *PAIR, "c12 AS occurrences"
    )
    window_counts = materialize(
        count_pairs(join_summary(exploded, decades, BY_DECADE), BY_DECADE)
    )
    ranked = rank_counts(window_counts, BY_DECADE, k)
    return ranked.selectExpr(*BY_DECADE, "rank", *PAIR, "c12", "llr")


def rank_normalized(
    valid_rows: DataFrame, stopwords: Stopwords, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank pairs after normalizing words and stopwords; ``spellings`` counts the merged variants."""
    normalized_stopwords = Stopwords(
        materialize(stopwords.words.withColumn("word", normalize_word("word")))
    )
    normalized = (
        count_pairs(stopwords.drop(valid_rows), BY_DECADE)
        .withColumnRenamed("c12", "occurrences")
        .withColumns({word_col: normalize_word(word_col) for word_col in PAIR})
    )
    merged = materialize(count_pairs(normalized, BY_DECADE, "count(*) AS spellings"))
    pairs = normalized_stopwords.drop(merged.filter("w1 != '' AND w2 != ''"))
    ranked = rank_counts(pairs, BY_DECADE, k)
    return ranked.selectExpr(*BY_DECADE, "rank", *PAIR, "c12", "spellings", "llr")


def rank_with_min_support(
    filtered_rows: DataFrame,
    min_volumes: int = 10,
    min_years: int = 3,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Rank the pairs that meet the volume and year thresholds; totals still include all pairs."""
    pairs = materialize(
        count_pairs(
            filtered_rows,
            BY_DECADE,
            "sum(greatest(volume_count, 0)) AS volumes",
            f"{count_distinct_years_sql('pub_year % 10', 0, 9)} AS years",
        )
    )
    is_eligible = f"volumes >= {min_volumes} AND years >= {min_years}"
    ranked = top_pairs(score_pairs(pairs, BY_DECADE).filter(is_eligible), BY_DECADE, k)
    return ranked.selectExpr(
        *BY_DECADE, "rank", *PAIR, "c12", "volumes", "years", "llr"
    )


def rank_chains(scored: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank chains of two significant pairs that share a middle word by the lower of their scores.

    Each middle word's incoming and outgoing edges are ranked separately. The chain of its i-th
    incoming and j-th outgoing edge ranks below all chains of higher-ranked edges, of which at most
    min(i, j) start and end with the same word. Only chains with i*j - min(i, j) <= k can therefore
    reach the top k, and the rest are pruned.
    """
    edges = materialize(
        filter_significant_pairs(scored)
        .filter("w1 != w2")
        .select(*BY_DECADE, *PAIR, "llr")
    )
    join_keys = [*BY_DECADE, "w2"]

    def select_top_edges(df: DataFrame, outer_word_col: str, prefix: str) -> DataFrame:
        ranked = top_k(
            df, join_keys, [round_score("llr").desc(), outer_word_col], k + 1
        )
        return ranked.withColumnsRenamed(
            {"llr": f"{prefix}_llr", "rank": f"{prefix}_rank"}
        )

    incoming = select_top_edges(edges, "w1", "in")
    outgoing = select_top_edges(edges.toDF(*join_keys, "w3", "llr"), "w3", "out")
    chains = (
        incoming.join(outgoing, join_keys)
        .filter(
            f"w1 != w3 AND bigint(in_rank) * out_rank - least(in_rank, out_rank) <= {k}"
        )
        .selectExpr(
            "*",
            "least(in_llr, out_llr) AS weak_llr",
            "greatest(in_llr, out_llr) AS strong_llr",
        )
    )
    order_by = [
        round_score("weak_llr").desc(),
        round_score("strong_llr").desc(),
        *PAIR,
        "w3",
    ]
    ranked = top_k(chains, BY_DECADE, order_by, k)
    return ranked.selectExpr(*BY_DECADE, "rank", *PAIR, "w3", "weak_llr", "strong_llr")


@query
def top_pairs_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top pairs per year, per century and over all time."""
    return rank_by_period(Corpus(spark, data_dir).yearly_counts())


@query
def sliding_window_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top pairs over sliding 30-year windows to smooth the rankings of sparse decades."""
    return rank_over_windows(Corpus(spark, data_dir).decade_counts())


@query
def normalized_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top pairs after merging spellings that differ in case, diacritics or punctuation."""
    corpus = Corpus(spark, data_dir)
    return rank_normalized(corpus.valid_rows(), corpus.stopwords)


@query
def well_attested_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top pairs that occur in many volumes and years rather than in a single book."""
    return rank_with_min_support(Corpus(spark, data_dir).kept_rows())


@query
def three_word_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely three-word expressions by joining significant pairs on a shared middle word."""
    return rank_chains(Corpus(spark, data_dir).decade_scores())
