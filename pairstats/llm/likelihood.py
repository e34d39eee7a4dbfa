"""Document likelihood scoring with language models."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit

from pairstats.llm.arrays import split_words
from pairstats.llm.context_trees import ContextTreeModel
from pairstats.llm.documents import read_input, unpack_rows
from pairstats.llm.features import (
    FeatureExtractor,
    count_features,
    load_model,
    save_model,
    sum_feature_values,
)
from pairstats.llm.findings import add_text_keys
from pairstats.operators.skew import salted_join
from pairstats.sources.scratch import materialize


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words plus an empty end-of-text token per text, with each token's text index."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    end_tokens = pa.repeat(pa.scalar("", words.type), len(texts))
    return pa.concat_arrays([words, end_tokens]), np.concatenate(
        [text_indices, np.arange(len(texts))]
    )


_TOKEN_FEATURES = FeatureExtractor("string", _tokenize)
_CONTENT_TYPE = "token counts"


@dataclass(frozen=True)
class UnigramModel:
    """Unigram baseline model. ``tokens`` is a materialized table of ``feature`` and ``count``."""

    tokens: DataFrame

    @classmethod
    def train(cls, docs: DataFrame) -> Self:
        """Count ASCII-lowercased words, split on ASCII whitespace, and end-of-text tokens."""
        return cls(materialize(count_features(docs, _TOKEN_FEATURES)))

    def save(self, path: str) -> None:
        """Save the model to a new directory so that it persists across sessions."""
        save_model(self.tokens, path, _CONTENT_TYPE)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`, rejecting incomplete or unrelated data."""
        return cls(load_model(spark, path, _CONTENT_TYPE)[0])

    def text_scores(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` and ``base_score`` for each distinct text.

        ``n_known`` counts in-vocabulary tokens. ``base_score`` is the log10 probability with
        add-one smoothing over the vocabulary and one out-of-vocabulary token. ``train_tokens`` is
        the total number of training tokens.
        """
        total_tokens, vocab_size = self.tokens.selectExpr(
            "ifnull(sum(count), 0)", "count(*)"
        ).first()
        token_weights = self.tokens.selectExpr(
            "*", "1D AS known", "log10(count + 1) AS weight"
        )
        return sum_feature_values(docs, _TOKEN_FEATURES, token_weights).select(
            "key",
            "copies",
            col("n_features").alias("n_tokens"),
            col("known").cast("long").alias("n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            expr(
                f"weight - n_features * {math.log10(total_tokens + vocab_size + 1)}D AS base_score"
            ),
        )


def score_documents(
    docs: DataFrame, *models: ContextTreeModel | UnigramModel
) -> DataFrame:
    """Add each model's ``text_scores`` columns. The models may be trained on another corpus.

    Null text is scored as empty text, which still has an end-of-text token. Texts are never
    truncated, and bytes or words unseen in training get a nonzero probability. Identical texts get
    identical scores, including duplicate rows and rows with null ids. Empty input gives empty
    output, and existing columns with the output names are overwritten. The texts are shuffled only
    if they are used downstream.
    """
    rows, score_columns = add_text_keys(docs), []
    for model in models:
        scores = model.text_scores(docs)
        key_sizes = scores.selectExpr("key", "copies AS key_rows")
        rows = salted_join(rows, scores.drop("copies"), ["key"], "left", key_sizes)
        score_columns += scores.drop("key", "copies").columns
    return unpack_rows(rows, *score_columns)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's likelihood with models trained on a 6/7 split.

    Documents with a null id are scored but excluded from training, and ``held_out`` is null.
    """
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    docs = read_input(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    train_docs = docs.filter("NOT held_out")
    models = UnigramModel.train(train_docs), ContextTreeModel.train(train_docs)
    return score_documents(docs, *models).drop("text")
