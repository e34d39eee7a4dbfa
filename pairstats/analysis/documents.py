"""Word association analysis for raw documents, without precomputed counts or a stopword list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, struct

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.association import log_likelihood
from pairstats.functions.text import tokenize_letters
from pairstats.operators.columns import aggregate, with_struct_fields
from pairstats.operators.counts import BY_LANG, PAIR, word_totals
from pairstats.operators.nearby_counts import count_cooccurrences
from pairstats.operators.ranking import DEFAULT_TOP_K, top_k
from pairstats.operators.scoring import filter_significant_pairs
from pairstats.operators.screening import split_by_membership_filter
from pairstats.operators.skew import (
    fits_broadcast,
    join_summary,
    lookup_join,
    repartition_for_compute,
)
from pairstats.operators.stopwords import Stopwords
from pairstats.operators.top_lists import rank_counts
from pairstats.sources.scratch import materialize

STOPWORDS_PER_LANGUAGE = 25


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang`` and lowercase ``tokens``, skipping rows with null lang or text.

    Tokenizing costs far more than reading, so input with few partitions is repartitioned first.
    """
    valid_docs = documents.filter("lang IS NOT NULL AND text IS NOT NULL")
    if (
        documents.rdd.getNumPartitions()
        <= documents.sparkSession.sparkContext.defaultParallelism
    ):
        valid_docs = repartition_for_compute(valid_docs, "doc_id")
    tokenized = with_struct_fields(
        valid_docs, struct(tokenize_letters("text").alias("tokens"))
    )
    return tokenized.select("doc_id", "lang", "tokens")


def count_words(tokenized: DataFrame) -> DataFrame:
    """Count the occurrences of each word per language, as ``uses``."""
    words = tokenized.selectExpr("lang", "explode(tokens) AS word")
    return aggregate(words, ["lang", "word"], "count(*) AS uses")


def derive_stopwords(
    word_counts: DataFrame, num_stopwords: int = STOPWORDS_PER_LANGUAGE
) -> Stopwords:
    """Select each language's most frequent tokens from :func:`count_words` as its stopwords."""
    return Stopwords(
        materialize(top_k(word_counts, BY_LANG, [desc("uses"), "word"], num_stopwords))
    )


def generate_token_pairs(tokenized: DataFrame, reach: int = 1) -> DataFrame:
    """Generate token pairs at most ``reach`` apart; ``place`` is the 0-based index of ``w1``."""
    return (
        tokenized.selectExpr("*", "posexplode(tokens) AS (place, w1)")
        .selectExpr("*", f"explode(sequence(1, {reach})) AS distance")
        .selectExpr("*", "get(tokens, place + distance) AS w2")
        .filter("w2 IS NOT NULL")
    )


def _count_filtered_pairs(
    tokenized: DataFrame, reach: int, metric_expr: str, min_count: int = 1
) -> DataFrame:
    """Materialize the pairs that contain no stopword, with ``c12`` and one additional metric."""
    word_counts = materialize(count_words(tokenized))
    stopwords = aggregate(
        derive_stopwords(word_counts).words, BY_LANG, "collect_list(word)"
    )
    token_totals = aggregate(word_counts, BY_LANG, "sum(uses)")
    pairs = count_cooccurrences(
        tokenized,
        reach,
        dict(stopwords.collect()),
        dict(token_totals.collect()),
        min_count,
    )
    return materialize(pairs.selectExpr("lang", *PAIR, "c12", metric_expr))


def rank_cooccurring_pairs(
    tokenized: DataFrame, reach: int = 1, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top-k pairs per language within ``reach``; stopwords count toward the distance."""
    pairs = _count_filtered_pairs(tokenized, reach, "distances / c12 AS mean_distance")
    ranked = rank_counts(pairs, BY_LANG, k)
    return ranked.selectExpr("lang", "rank", *PAIR, "c12", "mean_distance", "llr")


def count_bigrams(tokenized: DataFrame, min_count: int = 1) -> DataFrame:
    """Materialize the bigrams that contain no stopword, with their ``c12`` and ``docs`` counts.

    Pairs with a count below ``min_count`` are aggregated by word; see :func:`count_cooccurrences`.
    """
    return _count_filtered_pairs(tokenized, 1, "docs", min_count)


def rank_bigrams(tokenized: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top-k bigrams per language, with their document frequency."""
    ranked = rank_counts(count_bigrams(tokenized), BY_LANG, k)
    return ranked.selectExpr("lang", "rank", *PAIR, "c12", "docs", "llr")


def _find_phrases(pairs: DataFrame, min_count: int) -> DataFrame:
    """Materialize significant pairs that meet ``min_count``; rarer pairs only add to the totals."""
    marginals = word_totals(pairs, BY_LANG).select("lang", "word", "c1", "c2")
    marginals = materialize(
        marginals.filter(f"word IS NOT NULL AND greatest(c1, c2) >= {min_count}")
    )
    # Rare pairs are aggregated under both words, so compute n from w1 only to avoid double counting.
    pair_counts = pairs.filter("w1 IS NOT NULL").select("lang", *PAIR, "c12")
    joined = frequent_pairs = pair_counts.filter(
        f"w2 IS NOT NULL AND c12 >= {min_count}"
    )
    for word_col, total_col in zip(PAIR, ("c1", "c2")):
        totals = marginals.filter(f"{total_col} >= {min_count}").selectExpr(
            "lang", f"word AS {word_col}", total_col
        )
        joined = lookup_join(joined, totals, ["lang", word_col], stored=frequent_pairs)
    joined = join_summary(
        joined, aggregate(pair_counts, BY_LANG, "sum(c12) AS n"), BY_LANG
    )
    significant = filter_significant_pairs(joined.withColumn("llr", log_likelihood()))
    return materialize(significant.select(frequent_pairs.columns))


def mark_phrases(tokenized: DataFrame, min_count: int = 5) -> DataFrame:
    """Return each document's tokens as ``marked_text``, joining the words of a phrase with ``_``.

    A phrase is a significant pair that occurs at least ``min_count`` times in the document's
    language. Tokens are merged left to right and at most once, so in a run of overlapping phrases
    every other one is merged.
    """
    join_keys = [*BY_LANG, *PAIR]
    tokenized = materialize(tokenized)
    phrases = _find_phrases(count_bigrams(tokenized, min_count), min_count)
    occurrences = generate_token_pairs(tokenized).select("doc_id", "place", *join_keys)
    can_broadcast = fits_broadcast(phrases.select(join_keys))
    if not can_broadcast:
        _, occurrences = split_by_membership_filter(occurrences, phrases, join_keys)
    key_sizes = phrases.withColumnRenamed("c12", "key_rows")
    occurrences = lookup_join(
        occurrences,
        phrases.select(join_keys),
        join_keys,
        is_small=can_broadcast,
        key_sizes=key_sizes,
    )
    # Gaps and islands: place minus row number is constant within a run of overlapping phrases.
    run_id_expr = (
        "place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run"
    )
    run_offset_expr = "place - min(place) OVER (PARTITION BY doc_id, run) AS into_run"
    merge_positions = aggregate(
        occurrences.selectExpr("doc_id", "place", run_id_expr)
        .selectExpr("*", run_offset_expr)
        .filter("into_run % 2 = 0"),
        ["doc_id"],
        "sort_array(collect_list(place)) AS joins",
    )
    spaces_expr = "array_repeat(' ', place - ifnull(get(joins, i - 1) + 1, 0))"
    separators_expr = f"ifnull(flatten(transform(joins, (place, i) -> array_append({spaces_expr}, '_'))), array())"
    # Shuffle the tokens as a single string, which is much smaller than an array.
    texts = tokenized.selectExpr(
        "doc_id", "lang", "size(tokens) AS tokens", "array_join(tokens, ' ') AS text"
    )
    tokens_expr = "slice(split(text, ' '), 1, tokens)"
    marked_tokens_expr = f"zip_with({tokens_expr}, {separators_expr}, (token, gap) -> token || ifnull(gap, ' '))"
    return texts.join(merge_positions, "doc_id", "left").selectExpr(
        "doc_id",
        "lang",
        "tokens",
        "ifnull(array_size(joins), 0) AS phrases",
        f"rtrim(array_join({marked_tokens_expr}, '')) AS marked_text",
    )


def build_concordance(
    tokenized: DataFrame, width: int = 5, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each occurrence of the top-k bigrams, with up to ``width`` context tokens per side."""
    left_context_expr = (
        f"slice(tokens, greatest(place - {width}, 0) + 1, least(place, {width}))"
    )
    right_context_expr = f"slice(tokens, place + 3, {width})"
    # Safe to broadcast: there are at most k pairs per language.
    top_bigrams = broadcast(rank_cooccurring_pairs(tokenized, k=k))
    return (
        generate_token_pairs(tokenized)
        .join(top_bigrams, [*BY_LANG, *PAIR])
        .selectExpr(
            "doc_id",
            "place + 1 AS token_index",
            "lang",
            *PAIR,
            "rank",
            f"array_join({left_context_expr}, ' ') AS left_context",
            f"array_join({right_context_expr}, ' ') AS right_context",
        )
    )


@query
def document_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most strongly associated bigrams in the documents of each language."""
    return rank_bigrams(tokenize_documents(Corpus(spark, data_dir).table("documents")))


@query
def document_window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank associated words up to four positions apart in documents, with their mean distance."""
    return rank_cooccurring_pairs(
        tokenize_documents(Corpus(spark, data_dir).table("documents")), reach=4
    )


@query
def document_phrase_marking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge strongly associated pairs in each document into single terms for indexing."""
    return mark_phrases(tokenize_documents(Corpus(spark, data_dir).table("documents")))


@query
def top_pair_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every occurrence of the documents' top pairs in context, for manual review."""
    return build_concordance(
        tokenize_documents(Corpus(spark, data_dir).table("documents"))
    )
