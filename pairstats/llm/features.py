"""Count text features and sum a model's values over them, for models of any size.

A model is a table with one row per ``feature``. Only its most frequent rows are broadcast, up to a
fixed size in bytes, which resolves most features of any text map-side. All other features are
looked up with a join, so the broadcast limit affects performance but never the results.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from pairstats.llm.arrays import lengths_to_offsets
from pairstats.llm.documents import (
    limit_arrow_batch_size,
    map_texts,
    text_key,
    iter_text_chunks,
    sanitized_text,
)
from pairstats.operators.columns import aggregate
from pairstats.operators.skew import BYTES_PER_FIELD, salted_join
from pairstats.session import broadcast_bytes
from pairstats.sources.filesystem import FileSystem, literally
from pairstats.sources.manifests import PublishedOutput, publishing
from pairstats.sources.scratch import materialize_and_clean_up, materialize

# Approximate number of count rows a task buffers before merging and flushing them.
_HELD_COUNTS = 1 << 20

# Each Python worker on an executor holds its own copy of a broadcast, so use a fraction of the limit.
_BROADCAST_FRACTION = 1 / 3


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts one type of feature. ``of`` maps texts to their features and each one's text index."""

    type: str
    of: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(tables).group_by("values", use_threads=False)
    sums = groups.aggregate([("counts", "sum")])
    return pa.table({"feature": sums["values"], "count": sums["counts_sum"]})


def _count_partition_features(
    batches: Iterator[pa.RecordBatch], features: FeatureExtractor
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for texts in iter_text_chunks(batch["text"] for batch in batches):
        buffer.append(pa.Table.from_struct_array(features.of(texts)[0].value_counts()))
        if sum(map(len, buffer)) >= _HELD_COUNTS:
            yield from _merge_counts(buffer).to_batches()
            buffer = []
    if buffer:
        yield from _merge_counts(buffer).to_batches()
    # This worker stays alive alongside those of later stages, so release its unused memory.
    buffer.clear()
    pa.default_memory_pool().release_unused()


def count_features(docs: DataFrame, features: FeatureExtractor) -> DataFrame:
    """Return the ``count`` of each ``feature`` across all texts, shuffling only partial counts."""
    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        partial(_count_partition_features, features=features),
        f"feature {features.type}, count bigint",
    )
    return aggregate(partial_counts, ["feature"], "sum(count) AS count")


def save_model(
    model: DataFrame, path: str, content_type: str, **metadata: object
) -> None:
    """Publish a model table, recording its content type and ``metadata`` in the manifest."""
    with publishing(
        model.sparkSession, path, content=content_type, **metadata
    ) as staging_path:
        model.write.parquet(staging_path)


def load_model(
    spark: SparkSession, path: str, content_type: str
) -> tuple[DataFrame, Mapping[str, Any]]:
    """Load the table and metadata written by :func:`save_model`.

    Incomplete output is rejected because it would produce incorrect scores.
    """
    output = PublishedOutput.at(FileSystem(spark, path), path)
    if output:
        output.require_whole()
    if not output or output.facts.get("content") != content_type:
        raise ValueError(f"{path} holds no saved {content_type}")
    return spark.read.parquet(literally(path)), output.facts


def _collect_frequent_features(model: DataFrame) -> pa.Table:
    """Collect the highest-``count`` rows whose measured size fits the broadcast budget."""
    # Log-scale bucketing maps 64-bit counts to at most 512 buckets.
    bucket_expr = "floor(8 * log2(count))"
    size_expr = (
        f"sum(octet_length(string(feature)) + {BYTES_PER_FIELD * len(model.columns)})"
    )
    histogram = sorted(
        model.groupBy(expr(bucket_expr)).agg(expr(size_expr)).collect(), reverse=True
    )
    cumulative_sizes = accumulate(size for _, size in histogram)
    budget_bytes = _BROADCAST_FRACTION * broadcast_bytes(model.sparkSession)
    cutoff_bucket = next(
        (
            bucket
            for (bucket, _), total in zip(histogram, cumulative_sizes)
            if total > budget_bytes
        ),
        -1,
    )
    return model.where(f"{bucket_expr} > {cutoff_bucket}").drop("count").toArrow()


def _sum_frequent_features(
    portions: Iterator[pa.Array], features: FeatureExtractor, frequent: Broadcast
) -> Iterator[pa.Array]:
    index = pd.Index(frequent.value["feature"].to_numpy())
    value_columns = frequent.value.drop_columns("feature").column_names
    # Features missing from the index get position -1, which selects the appended 0.
    values = {
        name: np.append(frequent.value[name].to_numpy(), 0) for name in value_columns
    }
    for texts in portions:
        extracted, text_indices = features.of(texts)
        encoded, sum_per_text = extracted.dictionary_encode(), partial(
            np.bincount, minlength=len(texts)
        )
        positions = index.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))
        positions = positions.take(encoded.indices.to_numpy())
        miss_indices = np.flatnonzero(positions < 0)
        rare_features = extracted.take(
            miss_indices[np.argsort(text_indices[miss_indices], kind="stable")]
        )
        columns = {
            "n_features": sum_per_text(text_indices),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(sum_per_text(text_indices[miss_indices])),
                rare_features,
            ),
            **{
                name: sum_per_text(text_indices, values[name].take(positions))
                for name in value_columns
            },
        }
        yield pa.record_batch(columns).to_struct_array()
    pa.default_memory_pool().release_unused()


def sum_feature_values(
    docs: DataFrame,
    features: FeatureExtractor,
    model: DataFrame,
    extend_model: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Materialize each distinct text's ``key``, ``copies``, ``n_features`` and summed model values.

    ``model`` is a materialized table with ``feature``, a ``count`` of at least 1, and the double
    columns to sum. Features missing from it contribute nothing unless ``extend_model`` is given,
    which takes a DataFrame of the features to look up and returns a model that also covers them.
    """
    spark = docs.sparkSession
    value_columns = [name for name in model.columns if name not in ("feature", "count")]
    frequent = spark.sparkContext.broadcast(_collect_frequent_features(model))
    values_ddl = ", ".join(f"{name} double" for name in value_columns)
    schema = f"n_features bigint, rare array<{features.type}>, {values_ddl}"

    def compute_sums() -> DataFrame:
        sum_map_side = partial(
            _sum_frequent_features, features=features, frequent=frequent
        )
        # ``lot`` distinguishes duplicates, so the salted join can spread a frequent text's features.
        texts = docs.select(text_key(), xxhash64("doc_id").alias("lot"), "text")
        texts = materialize(map_texts(texts, sum_map_side, schema).drop("text"))
        rare_features = texts.selectExpr("key", "lot", "explode(rare) AS feature")
        full_model = (
            extend_model(rare_features.select("feature")) if extend_model else model
        )
        rare_values = salted_join(rare_features, full_model.drop("count"), ["feature"])
        return aggregate(
            texts.drop("rare").unionByName(
                rare_values.select("key", *value_columns), allowMissingColumns=True
            ),
            ["key"],
            "count(n_features) AS copies",
            "max(n_features) AS n_features",
            *(f"sum({name}) / count(n_features) AS {name}" for name in value_columns),
        )

    sums = materialize_and_clean_up(spark, compute_sums)
    frequent.unpersist()
    return sums
