"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from pairstats.llm.arrays import map_characters, lengths_to_offsets, to_list
from pairstats.llm.documents import (
    limit_arrow_batch_size,
    map_texts,
    read_input,
    sanitized_text,
)

UNDETERMINED = "und"

# Caps the weight matrix at 128 MiB. With more than 253 languages, n-grams are hashed to fewer
# buckets to stay within the limit.
_MAX_WEIGHTS = 1 << 25
_BUCKET_BITS = 17
_BLOCK_ROWS = 1024

_NGRAM_ORDER = 4
_WINDOW = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _bucket_bits(num_languages: int) -> int:
    return max(
        1, min(_BUCKET_BITS, (_MAX_WEIGHTS // (num_languages + 2) - 1).bit_length() - 1)
    )


def _num_model_rows(bits: int) -> int:
    """Return the number of hash buckets plus one, as row 0 is reserved for "no n-gram"."""
    return (1 << bits) + 1


def _fold_character(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or 0 for a word separator."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _iter_ngram_rows(
    texts: list[str], bits: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the texts' n-grams as a sparse matrix, one window of characters at a time.

    Each item holds the slice of texts that overlap the window, their start offsets within it, and
    the model row index for each n-gram length and position. An n-gram can include the separators
    around a word but never spans two words.
    """
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    joined = " ".join(["", *texts]) + " " * (_NGRAM_ORDER - 1)
    window = min(_WINDOW, 1 << (bits - 1))
    for start in range(0, offsets[-1], window):
        symbols = map_characters(
            joined[start : start + window + _NGRAM_ORDER - 1], _fold_character
        )
        size = len(symbols) - _NGRAM_ORDER + 1
        in_word = symbols > 0
        rows = np.empty((_NGRAM_ORDER, size), np.uint32)
        hashes = np.ones(size, np.uint32)
        valid = in_word[:size]
        for i in range(_NGRAM_ORDER):
            hashes = (hashes + symbols[i : i + size]) * _HASH_MULTIPLIER
            if i == 1:
                valid = valid | in_word[1 : 1 + size]
            elif i > 1:
                valid = valid & in_word[i - 1 : i - 1 + size]
            rows[i] = ((hashes >> (32 - bits)) + 1) * valid
        first_text = np.searchsorted(offsets, start, "right") - 1
        text_slice = slice(first_text, np.searchsorted(offsets, start + size))
        yield text_slice, np.maximum(offsets[text_slice] - start, 0), rows


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_num_model_rows(bits), np.int64))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = to_list(batch["text"].filter(pc.equal(batch["lang"], lang)))
            for _, _, rows in _iter_ngram_rows(texts, bits):
                counts[lang] += np.bincount(
                    rows.ravel(), minlength=_num_model_rows(bits)
                )
    for lang, totals in counts.items():
        seen = np.flatnonzero(totals)
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(seen)), "row": seen, "n": totals[seen]}
        )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and n-gram bucket log likelihoods for each language.

    ``weights`` has one column per language, plus two indicator columns used to count a text's
    n-grams seen in training and its total n-grams.
    """

    languages: list[str]
    log_priors: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame, smoothing: float = 0.1) -> "LanguageModel":
        """Fit the model on all documents with a non-null ``lang``, including duplicate rows.

        Counts are pre-aggregated per task, so only model-sized tables are shuffled, and the totals
        are collected as dense arrays. Any number of languages is supported.
        """
        limit_arrow_batch_size(docs.sparkSession)
        labelled = docs.select(
            col("lang").cast("string"), sanitized_text().alias("text")
        ).dropna()
        docs_per_lang = dict(labelled.groupBy("lang").count().collect())
        languages = sorted(docs_per_lang)
        bits = _bucket_bits(len(docs_per_lang))

        def to_dense_block(block: pa.Table) -> pa.Table:
            totals = (
                np.bincount(block["place"], block["n"]).astype(np.float32).tobytes()
            )
            return block.select(["lang", "first"])[:1].append_column(
                "totals", [[totals]]
            )

        dense_blocks = (
            labelled.mapInArrow(
                partial(_count_ngrams, bits=bits), "lang string, row long, n long"
            )
            .filter("row > 0")
            .selectExpr(
                "lang", f"row % {_BLOCK_ROWS} AS place", "row - place AS first", "n"
            )
            .groupBy("lang", "first", "place")
            .agg(F.sum("n").alias("n"))
            .groupBy("lang", "first")
            .applyInArrow(to_dense_block, "lang string, first long, totals binary")
        )
        counts = np.zeros((_num_model_rows(bits), len(languages)), np.float32)
        for lang, offset, totals in dense_blocks.collect():
            block = np.frombuffer(totals, np.float32)
            counts[offset : offset + len(block), bisect_left(languages, lang)] = block

        # Mask buckets unseen in training, which would favour the languages with the least data.
        seen = counts.any(axis=1, keepdims=True)
        log_probs = np.log(
            (counts + smoothing) / (counts.sum(axis=0) + smoothing * len(counts))
        )
        weights = np.column_stack([log_probs * seen, seen, np.arange(len(counts)) > 0])
        doc_counts = np.array([docs_per_lang[lang] for lang in languages], float)
        return cls(
            languages, np.log(doc_counts / doc_counts.sum()), weights.astype(np.float32)
        )

    def predict(self, texts: list[str]) -> pa.StructArray:
        """Return the most likely language and its score for each text."""
        sums = np.zeros((len(texts), self.weights.shape[1]))
        for text_slice, starts, rows in _iter_ngram_rows(
            texts, _bucket_bits(len(self.languages))
        ):
            position_weights = sum(
                self.weights.take(indices, axis=0) for indices in rows
            )
            sums[text_slice] += np.add.reduceat(position_weights, starts, dtype=float)

        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        if self.languages:
            # Each character appears in n-grams of every length, so scale to avoid overcounting.
            logits = sums[has_letters, :-2] / _NGRAM_ORDER + self.log_priors
            posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            labels[has_letters] = np.array(self.languages, object)[
                logits.argmax(axis=1)
            ]
            scores[has_letters] = (
                posterior * sums[has_letters, -2] / sums[has_letters, -1]
            )
        columns = [pa.array(labels, pa.string()), scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns based only on the text, without a shuffle.

    The score is the language's posterior probability times the fraction of the text's n-grams seen
    in training, so unknown scripts also score low. Null or empty texts and texts without letters
    get ``und`` and 0, as do all texts if the model has no languages. Ties are broken
    alphabetically. Rows are scored independently, including duplicates and rows with null ids.
    Texts are never truncated, empty input gives empty output, and existing columns with the output
    names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        return (local_model.predict(to_list(texts)) for texts in batches)

    return map_texts(docs, predict, "lang_pred string, score double")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on an 80% split.

    Documents with a null id are predicted but excluded from training, and ``held_out`` is null.
    """
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_input(spark, data_dir)
    model = LanguageModel.train(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
