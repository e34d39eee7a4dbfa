"""Audit stopword lists: measure their impact, suggest additions and compare alternative lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import (
    BY_DECADE,
    BY_LANG,
    PAIR,
    count_pairs,
    group_totals,
)
from pairstats.operators.ranking import DEFAULT_TOP_K, top_k
from pairstats.operators.records import parse
from pairstats.operators.skew import join_summary
from pairstats.operators.stopwords import Stopwords
from pairstats.operators.top_lists import rank_counts
from pairstats.plans.settings import LANGUAGES
from pairstats.sources.scratch import materialize


def measure_stopword_impact(valid_rows: DataFrame, stopwords: Stopwords) -> DataFrame:
    """Count the rows each stopword matches and the occurrences removed by that stopword alone."""
    # Null out all other words so that rows are grouped only by the stopwords they contain.
    masked = stopwords.flag(valid_rows).selectExpr(
        "lang",
        "occurrences",
        "if(w1_listed, w1, NULL) AS w1",
        "if(w2_listed AND w1 != w2, w2, NULL) AS w2",
    )
    masked_counts = materialize(count_pairs(masked, BY_LANG, "count(*) AS rows_hit"))
    word_stats = aggregate(
        masked_counts.selectExpr("*", "explode(array_compact(array(w1, w2))) AS word"),
        ["lang", "word"],
        "sum(rows_hit) AS rows_hit",
        "sum(c12) AS occurrences",
        "sum(if(w1 IS NULL OR w2 IS NULL, c12, 0)) AS regained",
    )
    shares = join_summary(
        word_stats, group_totals(masked_counts, BY_LANG), BY_LANG
    ).selectExpr(*word_stats.columns, "occurrences / n AS share")
    return stopwords.words.distinct().join(shares, ["lang", "word"], "left").fillna(0)


def suggest_stopwords(filtered_rows: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` words per language with the most distinct co-occurring words."""
    # Encode the 70 supported decades in two 64-bit bitmasks, one for even and one for odd decades.
    decade_bit = "shiftleft(1L, int(decade DIV 20 % 64))"
    pairs = materialize(
        count_pairs(
            filtered_rows,
            BY_LANG,
            f"bit_or(if(decade % 20 = 0, {decade_bit}, 0)) AS even_decades",
            f"bit_or(if(decade % 20 = 0, 0, {decade_bit})) AS odd_decades",
        )
    )
    word_stats = aggregate(
        pairs.selectExpr("*", "posexplode(array(w1, w2)) AS (side, word)"),
        ["lang", "word"],
        "count_if(side = 0) AS followers",
        "count_if(side = 1) AS leaders",
        "sum(double(c12)) AS frequency",
        "bit_count(bit_or(even_decades)) + bit_count(bit_or(odd_decades)) AS decades",
    )
    ranked = top_k(word_stats, BY_LANG, [expr("followers + leaders").desc(), "word"], k)
    return join_summary(ranked, group_totals(pairs, BY_LANG), BY_LANG).selectExpr(
        "lang",
        "rank",
        "word",
        "followers",
        "leaders",
        "frequency / n / 2 AS share",
        "decades",
    )


def compare_stopword_lists(
    records: DataFrame, standard: Stopwords, custom: Stopwords, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compare pair ranks and scores under two stopword lists, counting the records only once."""
    pairs = materialize(count_pairs(parse(records), BY_DECADE))
    variants = (
        standard.drop(pairs)
        .selectExpr("*", "'standard' AS side")
        .union(custom.drop(pairs).selectExpr("*", "'custom'"))
    )
    group_keys = ["side", *BY_DECADE]
    ranked = rank_counts(materialize(variants), group_keys, k)
    pivot_columns = [
        f"max({metric}) FILTER (WHERE side = '{side}') AS {side}_{metric}"
        for side in ("standard", "custom")
        for metric in ("rank", "llr")
    ]
    status = "if(count(*) = 2, 'both', max(side) || '_only') AS status"
    return aggregate(ranked, [*BY_DECADE, *PAIR], *pivot_columns, status)


@query
def stopword_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the corpus each stopword removes, and which stopwords never match."""
    corpus = Corpus(spark, data_dir)
    return measure_stopword_impact(corpus.valid_rows(), corpus.stopwords)


@query
def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additional stopwords: the words that co-occur with the most distinct words."""
    return suggest_stopwords(Corpus(spark, data_dir).kept_rows())


@query
def stopword_list_ranking_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how custom stopword lists would change their languages' published top-k lists."""
    corpus = Corpus(spark, data_dir)
    custom_lines = corpus.table("custom_stopword_lines").filter(
        col("lang").isin(*LANGUAGES)
    )
    languages = [row.lang for row in custom_lines.select("lang").distinct().collect()]
    records = corpus.table("ngram_records").filter(col("lang").isin(languages))
    return compare_stopword_lists(
        records, corpus.stopwords, Stopwords.from_lines(custom_lines)
    )
