"""Count token co-occurrences within a window without shuffling one row per pair.

Most pairs in a text are rare, so map-side aggregation alone saves little. Instead, each task
dictionary-encodes a batch of documents, counts its pairs by sorting, and emits the partial counts
as packed arrays, one row per cell of a grid over the hashes of the two words.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pairstats.operators.counts import PAIR
from pairstats.session import rows_per_slice

_TOKENS_PER_BATCH = 1_000_000
_SLICES_PER_CELL = 32

_MEASURES = ("c12", "docs", "distances")
_COUNTS_SCHEMA = (
    "lang string, w1 string, w2 string, c12 bigint, docs bigint, distances bigint"
)
_PARTIAL_COUNTS_SCHEMA = (
    "cell int, lang string, w1 array<string>, w1_places binary, w2 array<string>, "
    "w2_places binary, c12 binary, docs binary, distances binary, pairs int"
)


def count_cooccurrences(
    tokenized: DataFrame,
    max_distance: int,
    stopwords: Mapping[str, Sequence[str]],
    token_counts: Mapping[str, int],
    min_count: int = 1,
) -> DataFrame:
    """Return ``c12``, ``docs`` and summed ``distances`` for pairs at most ``max_distance`` apart.

    Per language, ``stopwords`` is a short list of tokens that count toward distance but form no
    pairs, and ``token_counts`` is the number of tokens. Pairs below ``min_count`` are not returned
    individually. Their ``c12`` is summed per word into rows whose other word is null, which
    preserves every word's marginal totals.
    """
    spark = tokenized.sparkSession
    grids = {}
    num_cells = 0
    for lang, num_tokens in sorted(token_counts.items()):
        num_slices = num_tokens * max_distance / rows_per_slice(spark)
        num_cores = (
            spark.sparkContext.defaultParallelism
            * num_tokens
            / sum(token_counts.values())
        )
        grid_size = math.ceil(
            max(num_slices / _SLICES_PER_CELL, min(num_slices, num_cores)) ** 0.5
        )
        grids[lang] = num_cells, grid_size
        num_cells += grid_size * grid_size

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in filter(grids.get, batch["lang"].unique().to_pylist()):
                docs = batch["tokens"].filter(pc.equal(batch["lang"], lang))
                chunk_ids = (
                    np.cumsum(docs.value_lengths().fill_null(0)) // _TOKENS_PER_BATCH
                )
                lang_stopwords = stopwords.get(lang, [])
                for start, end in pairwise([*_group_starts(chunk_ids), len(docs)]):
                    yield from _pieces(
                        lang,
                        max_distance,
                        lang_stopwords,
                        docs[start:end],
                        *grids[lang],
                    )

    partials = tokenized.select("lang", "tokens").mapInArrow(
        count_partition, _PARTIAL_COUNTS_SCHEMA
    )
    partitioned = partials.repartitionById(max(num_cells, 1), "cell")
    return partitioned.groupBy("cell").applyInArrow(
        lambda cell: _merge_partial_counts(cell, min_count), _COUNTS_SCHEMA
    )


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """Return the first index of each distinct key in a sorted array."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def _argsort_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and the start of each group in the sorted order."""
    order = np.argsort(keys)
    return order, _group_starts(keys[order])


def _pack_segments(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment between ``bounds`` as bytes, in the smallest dtype that fits all values."""
    downcast = values.astype(np.min_scalar_type(values.max()))
    offsets = pa.array(bounds * downcast.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(downcast)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _pieces(
    lang: str,
    max_distance: int,
    stopwords: Sequence[str],
    docs: pa.Array,
    cell_offset: int,
    grid_size: int,
) -> Iterator[pa.RecordBatch]:
    encoded = docs.flatten().dictionary_encode()
    vocab = encoded.dictionary
    token_ids = encoded.indices.to_numpy()
    doc_ids = np.repeat(np.arange(len(docs)), docs.value_lengths().fill_null(0))
    is_valid = ~np.asarray(pc.is_in(vocab, pa.array(stopwords, vocab.type)))[token_ids]
    shape = (len(vocab), len(vocab), len(docs), max_distance)
    key_arrays = []
    for gap in range(1, max_distance + 1):
        positions = np.flatnonzero(
            is_valid[:-gap] & is_valid[gap:] & (doc_ids[:-gap] == doc_ids[gap:])
        )
        if len(positions):
            coords = (
                token_ids[positions],
                token_ids[positions + gap],
                doc_ids[positions],
                gap - 1,
            )
            key_arrays.append(np.ravel_multi_index(coords, shape))
    if not key_arrays:
        return

    occurrence_keys = np.sort(np.concatenate(key_arrays))
    pair_doc_keys = occurrence_keys // max_distance
    pair_keys = pair_doc_keys // len(docs)
    starts = _group_starts(pair_keys)
    measures = (
        np.diff(starts, append=len(occurrence_keys)),
        np.add.reduceat(np.append(1, pair_doc_keys[1:] != pair_doc_keys[:-1]), starts),
        np.add.reduceat(occurrence_keys - pair_doc_keys * max_distance + 1, starts),
    )
    word_ids = np.divmod(pair_keys[starts], len(vocab))

    word_buckets = (
        pd.util.hash_array(vocab.to_numpy(zero_copy_only=False), categorize=False)
        % grid_size
    )
    word_buckets = word_buckets.astype(np.min_scalar_type(grid_size * grid_size))
    cell_ids = word_buckets[word_ids[0]] * grid_size + word_buckets[word_ids[1]]
    order = np.argsort(cell_ids, kind="stable")
    cell_ids = cell_ids[order].astype(np.int64)
    starts = _group_starts(cell_ids)
    bounds = np.append(starts, len(cell_ids))
    columns = {
        "cell": pa.array(cell_offset + cell_ids[starts], pa.int32()),
        "lang": [lang] * len(starts),
    }
    for name, ids in zip(PAIR, word_ids):
        # Dictionary codes are assigned in order of appearance, so each cell's codes are contiguous.
        encoded = pa.array(cell_ids * len(vocab) + ids[order]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        cell_words = vocab.take(encoded.dictionary.to_numpy() % len(vocab))
        columns[name] = pa.ListArray.from_arrays(
            np.append(codes[starts], len(cell_words)), cell_words
        )
        local_indices = codes - np.repeat(codes[starts], np.diff(bounds))
        columns[f"{name}_places"] = _pack_segments(local_indices, bounds)
    columns |= {
        name: _pack_segments(values[order], bounds)
        for name, values in zip(_MEASURES, measures)
    }
    yield pa.record_batch(columns | {"pairs": pa.array(np.diff(bounds), pa.int32())})


def _merge_partial_counts(partials: pa.Table, min_count: int) -> pa.Table:
    """Merge the partial counts of one grid cell into final pair counts.

    Pairs are sorted by descending count, so a scan for frequent pairs can skip most pages of the
    written table.
    """
    pairs_per_row = partials["pairs"].to_numpy()

    def unpack_column(name: str) -> np.ndarray:
        segments = zip(partials[name].to_pylist(), pairs_per_row.tolist())
        arrays = [
            np.frombuffer(data, f"u{len(data) // size}") for data, size in segments
        ]
        return np.concatenate(arrays, dtype=np.int64)

    vocabs, word_ids = [], []
    for name in PAIR:
        word_lists = partials[name].combine_chunks()
        encoded = word_lists.flatten().dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        flat_indices = unpack_column(f"{name}_places") + np.repeat(
            offsets[:-1] - offsets[0], pairs_per_row
        )
        vocabs.append(encoded.dictionary)
        word_ids.append(encoded.indices.to_numpy()[flat_indices])
    order, starts = _argsort_groups(
        np.ravel_multi_index(word_ids, tuple(map(len, vocabs)))
    )
    word_ids = [ids[order[starts]] for ids in word_ids]
    sums = {
        name: np.add.reduceat(unpack_column(name)[order], starts) for name in _MEASURES
    }
    is_rare = sums["c12"] < min_count
    rare_tables = []
    for name, vocab, ids in zip(PAIR, vocabs, word_ids):
        rare_sums = np.bincount(ids[is_rare], sums["c12"][is_rare]).astype(np.int64)
        rare_tables.append(
            pa.table(
                {
                    name: vocab.take(np.flatnonzero(rare_sums)),
                    "c12": rare_sums[rare_sums > 0],
                }
            )
        )
    order = np.argsort(-sums["c12"], kind="stable")[: np.count_nonzero(~is_rare)]
    counts = {
        name: vocab.take(ids[order]) for name, vocab, ids in zip(PAIR, vocabs, word_ids)
    }
    counts |= {name: sums.pop(name)[order] for name in _MEASURES}
    result = pa.concat_tables(
        [pa.table(counts), *rare_tables], promote_options="default"
    )
    return result.add_column(0, "lang", pa.repeat(partials["lang"][0], len(result)))
