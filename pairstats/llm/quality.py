"""Quality filtering with heuristic rules followed by boosted trees over document statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, avg, col, expr, xxhash64

from pairstats.llm.arrays import factorize, map_characters, split_words, to_list
from pairstats.llm.boosting import Forest, fit_forest
from pairstats.llm.documents import map_texts, read_input
from pairstats.sources.scratch import materialize

MAX_TRAINING_ROWS = 50_000

BASE_FAILED_SQL = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_SYMBOLS = "#*$%&|<>"
_CHARACTER_COUNTS = ("n_symbols", "n_capitals", "n_small_letters", "n_digits")
_WORD_COUNTS = ("n_words", "n_distinct_words", "word_chars", "n_repeat_words")
STATISTICS = (*_WORD_COUNTS, "n_lines", "n_dup_lines", *_CHARACTER_COUNTS)

# Feature expressions and their monotonic constraints: increasing (1), decreasing (-1) or none (0).
FEATURES = {
    "n_words": 1,
    "word_chars / greatest(n_words, 1)": 0,
    "n_words / greatest(n_lines, 1)": 0,
    "n_distinct_words / greatest(n_words, 1)": 0,
    "n_repeat_words / greatest(n_words, 1)": -1,
    "n_dup_lines / greatest(n_lines, 1)": -1,
    "n_symbols / greatest(word_chars, 1)": -1,
    "n_capitals / greatest(word_chars, 1)": -1,
    "n_digits / greatest(word_chars, 1)": -1,
    "(n_capitals + n_small_letters) / greatest(word_chars, 1)": 1,
}

BASE_RULES_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""


def _character_class_index(character: str) -> int:
    """Return the character's index in ``_CHARACTER_COUNTS``, or one past the last if none fits."""
    class_matches = (
        character in _SYMBOLS,
        character.isupper(),
        character.isalpha(),
        character.isdigit(),
    )
    return (*class_matches, True).index(True)


def _pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return factorize((first << 32) + second)


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Return a mask of each id's first occurrence. The ids must come from :func:`factorize`."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    # Ids are scoped to a single text, so repeats are never counted across texts.
    words, text_indices = split_words(texts)
    word_ids = _pair_ids(text_indices, factorize(words))
    trigram_ids = _pair_ids(_pair_ids(word_ids[:-2], word_ids[1:-1]), word_ids[2:])
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    is_repeat_word = np.zeros(len(words), bool)
    is_repeat_word[repeat_starts[:, None] + np.arange(3)] = True

    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[is_non_blank]
    line_ids = _pair_ids(line_text_indices, factorize(lines)[is_non_blank])

    n_classes = len(_CHARACTER_COUNTS) + 1
    bin_indices = np.repeat(
        n_classes * np.arange(len(texts)), pc.utf8_length(texts).to_numpy()
    )
    bin_indices += map_characters("".join(to_list(texts)), _character_class_index)
    char_counts = np.bincount(bin_indices, minlength=n_classes * len(texts)).reshape(
        -1, n_classes
    )
    columns = [
        count_per_text(text_indices),
        count_per_text(text_indices[_is_first_occurrence(word_ids)]),
        count_per_text(text_indices, pc.utf8_length(words).to_numpy()),
        count_per_text(text_indices[is_repeat_word]),
        count_per_text(line_text_indices),
        count_per_text(line_text_indices[~_is_first_occurrence(line_ids)]),
        *char_counts.T[:-1],
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the exact counts listed in :data:`STATISTICS`; all are 0 for a null or empty text.

    Words are split on ASCII whitespace, and blank lines are ignored. A duplicate line equals an
    earlier line. A repeat word belongs to a trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return map_texts(docs, lambda batches: map(_compute_statistics, batches), schema)


def _feature_vector() -> Column:
    return array(*(expr(feature).cast("double") for feature in FEATURES)).alias(
        "features"
    )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, len(FEATURES))


def train_quality_model(
    statistics: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> Forest:
    """Fit boosted trees on at most ``max_rows`` labelled documents, sampled by hashing their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null ids and labels are
    ignored, multiple labels for a document are averaged, and duplicate documents count once.
    """
    mean_labels = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("good")
    )
    examples = statistics.select("doc_id", _feature_vector()).distinct()
    labelled = materialize(examples.join(mean_labels.dropna(), "doc_id"))
    # Filter on the hash before the limit so that each task does not send a full-size sample.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = labelled.filter(sample_key * labelled.count() <= max_rows)
    sample = candidates.orderBy(sample_key, "features").limit(max_rows).toArrow()
    return fit_forest(
        _to_feature_matrix(sample["features"]),
        sample["good"].to_numpy(),
        [*FEATURES.values()],
    )


def predict_quality(
    statistics: DataFrame, model: Forest, threshold: float = 0.5
) -> DataFrame:
    """Add ``base_failed``, ``quality_score`` and ``kept`` to the output of :func:`with_statistics`.

    A document fails the base rules if it has fewer than 50 words (including null and empty texts)
    or if over half its words are repeats. Other documents are kept if their score is at least
    ``threshold``; a model trained without labels keeps all of them. Each row, including duplicates,
    is scored independently on its full text. Empty input gives empty output, and existing columns
    with the same name as an output column are overwritten.
    """

    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(model.predict(_to_feature_matrix(features)))

    scores = arrow_udf(score_batch, "double").asNondeterministic()(_feature_vector())
    return statistics.withColumns(
        {"base_failed": expr(BASE_FAILED_SQL), "quality_score": scores}
    ).withColumn("kept", ~col("base_failed") & (col("quality_score") >= threshold))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality filter, along with the underlying counts."""
    docs = read_input(spark, data_dir).select("doc_id", "text")
    statistics = materialize(with_statistics(docs).drop("text"))
    model = train_quality_model(statistics, read_input(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return predict_quality(statistics, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_score"
    )
