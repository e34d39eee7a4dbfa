"""Profile each decade of the corpus to assess the reliability of its top-k list."""

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.text import detect_script
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE
from pairstats.operators.ranking import DEFAULT_TOP_K
from pairstats.operators.skew import repartition_for_compute
from pairstats.operators.top_lists import rank_counts
from pairstats.session import rows_per_slice

_DECADE_WINDOW_SQL = "PARTITION BY lang, decade"


def profile_scripts(pairs: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Compute the pair count, occurrence share and top-k entry count per decade and script."""
    keys = [*BY_DECADE, "script"]
    script = detect_script("concat(w1, w2)")
    script_totals = aggregate(
        pairs.withColumn("script", script),
        keys,
        "count(*) AS pairs",
        "sum(c12) AS occurrences",
    ).selectExpr(
        "*", f"occurrences / sum(occurrences) OVER ({_DECADE_WINDOW_SQL}) AS share"
    )
    ranked = rank_counts(pairs, BY_DECADE, k)
    top_k_counts = aggregate(
        ranked.withColumn("script", script), keys, "count(*) AS listed"
    )
    return script_totals.join(top_k_counts, keys, "left").fillna(0, "listed")


def profile_decades(pairs: DataFrame) -> DataFrame:
    """Compute the size, sparsity, entropy and Zipf slope of each decade's pair counts.

    All metrics except vocabulary size are derived from the frequency spectrum (the number of pairs
    with each count). The spectrum is small: a total of n allows fewer than sqrt(2n) distinct counts.
    """
    spectrum = aggregate(pairs, [*BY_DECADE, "c12"], "count(*) AS tied").selectExpr(
        "*",
        f"sum(c12 * tied) OVER ({_DECADE_WINDOW_SQL}) AS n",
        f"sum(tied) OVER ({_DECADE_WINDOW_SQL} ORDER BY c12 DESC) AS last_rank",
    )
    decade_stats = aggregate(
        spectrum,
        BY_DECADE,
        "max(n) AS n",
        "sum(tied) AS pairs",
        "sum(if(c12 = 1, tied, 0)) AS single_pairs",
        "sum(tied * c12 / n * log2(n / c12)) AS entropy_bits",
    )
    words = pairs.selectExpr(*BY_DECADE, "explode(array(w1, w2)) AS word")
    vocab_sizes = aggregate(words, BY_DECADE, "count(DISTINCT word) AS words")
    profiles = decade_stats.join(vocab_sizes, list(BY_DECADE)).join(
        _fit_zipf_slopes(spectrum), list(BY_DECADE)
    )
    return profiles.selectExpr(
        *BY_DECADE, "n", "pairs", "words", "single_pairs", "entropy_bits", "zipf_slope"
    )


def _fit_zipf_slopes(spectrum: DataFrame) -> DataFrame:
    """Regress log count on log rank. Ranks are generated in chunks to avoid sorting the pairs."""
    chunk_size = rows_per_slice(spectrum.sparkSession)
    chunk_starts = (
        f"explode(sequence(last_rank - tied + 1, last_rank, {chunk_size})) AS start"
    )
    ranks = repartition_for_compute(
        spectrum.selectExpr("*", chunk_starts), *BY_DECADE, "start"
    ).selectExpr(
        *BY_DECADE,
        "c12",
        f"explode(sequence(start, least(start + {chunk_size - 1}, last_rank))) AS rank",
    )
    return aggregate(ranks, BY_DECADE, "regr_slope(ln(c12), ln(rank)) AS zipf_slope")


@query
def script_mix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each corpus and its top-k lists is in another script or has no letters."""
    return profile_scripts(Corpus(spark, data_dir).decade_counts())


@query
def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, sparsity and frequency distribution of each decade."""
    return profile_decades(Corpus(spark, data_dir).decade_counts())
