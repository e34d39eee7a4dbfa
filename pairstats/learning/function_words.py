"""Learn stopword lists from raw records alone, for languages that have none.

Frequency alone cannot distinguish a function word from a frequent content word or part of a fixed
phrase. Two other properties can: it co-occurs with almost any word, and it is short (Zipf 1935).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.text import trim_sql
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_LANG, PAIR
from pairstats.operators.ranking import top_k
from pairstats.operators.records import parse
from pairstats.operators.skew import join_summary
from pairstats.plans.run_store import escape_folder_name
from pairstats.sources.filesystem import FileSystem
from pairstats.sources.manifests import publishing
from pairstats.sources.scratch import materialize, new_output_path

# Number of common words used to estimate a language's word length distribution. Rarer words are
# excluded because they get longer as the corpus grows.
_NUM_COMMON_WORDS = 500


def find_function_words(
    parsed: DataFrame, min_share: float = 0.001, min_pairs: int = 5, max_length: int = 4
) -> DataFrame:
    """Return each language's function words, with the number of ``records`` containing each.

    A function word occurs in at least ``min_share`` of its language's distinct pairs and in at
    least ``min_pairs`` pairs, so a language has at most ``2 / min_share`` of them. It also has at
    most ``max_length`` characters and is shorter than the majority of its language's common words.
    Words that would be altered or parsed as a comment when read from a stopword file are excluded.
    """
    pair_counts = aggregate(parsed, [*BY_LANG, *PAIR], "count(*) AS records")
    pair_words = pair_counts.selectExpr(
        "*", "posexplode(array_distinct(array(w1, w2))) AS (side, word)"
    )
    agg_exprs = (
        "sum(records) AS records",
        "count(*) AS pairs",
        "count_if(side = 0) AS followers",
    )
    word_stats = materialize(aggregate(pair_words, ["lang", "word"], *agg_exprs))
    longer_share_exprs = (
        f"avg(int(length(word) > {length}))" for length in range(max_length + 1)
    )
    common_words = top_k(
        word_stats, BY_LANG, [desc("pairs"), "word"], _NUM_COMMON_WORDS
    )
    length_stats = aggregate(
        common_words, BY_LANG, f"array({', '.join(longer_share_exprs)}) AS longer"
    )
    pair_totals = aggregate(word_stats, BY_LANG, "sum(followers) AS all_pairs")
    return (
        join_summary(word_stats, length_stats.join(pair_totals, "lang"), BY_LANG)
        .filter(f"pairs >= greatest({min_pairs}, {min_share}D * all_pairs)")
        .filter("get(longer, length(word)) > 0.5")
        .filter(f"word = {trim_sql('word')} AND left(word, 1) NOT IN ('#', '\ufeff')")
        .select("lang", "word", "records")
    )


def learn_stopword_files(
    records: DataFrame, output_path: str, include_key: bool = False
) -> DataFrame:
    """Run :func:`find_function_words` on raw records, publish ``<lang>.txt`` and return the words.

    Every language with at least one record gets a file, sorted by descending word frequency.
    """
    spark = records.sparkSession
    with publishing(spark, output_path, content="stopwords") as staging_path:
        stopwords = materialize(find_function_words(parse(records, include_key)))
        sorted_words_expr = (
            "sort_array(collect_list(struct(-records, word))).word AS words"
        )
        lang_stopwords = (
            records.select("lang").distinct().join(stopwords, "lang", "left")
        )
        for lang, words in aggregate(
            lang_stopwords.dropna(subset="lang"), BY_LANG, sorted_words_expr
        ).collect():
            lines = "".join(f"{word}\n" for word in words if word)
            FileSystem(spark, staging_path).write_text(
                f"{staging_path}/{escape_folder_name(lang)}.txt", lines
            )
    return stopwords


@query
def learned_stopword_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a stopword file per language from raw records and flag words in the standard list."""
    corpus = Corpus(spark, data_dir)
    learned = learn_stopword_files(
        corpus.table("ngram_records"), new_output_path(spark, "stopwords")
    )
    standard = corpus.stopwords.words.distinct().selectExpr(
        "*", "true AS in_standard_list"
    )
    return learned.join(standard, ["lang", "word"], "left").fillna(False)
