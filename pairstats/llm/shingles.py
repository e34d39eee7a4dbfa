"""Word shingling, MinHash signatures, and pairwise set intersections within a bucket."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pairstats.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    split_words,
)

# Number of 16-bit tokens in each set's MinHash signature.
NUM_PERMUTATIONS = 128

# Elements that occur in more sets than this are counted by matrix multiplication, in column blocks.
_MAX_SMALL_SET_COUNT = 8
_COLUMNS_PER_BLOCK = 2048

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = (
    np.random.RandomState(0).randint(1 << 32, size=NUM_PERMUTATIONS, dtype=np.uint32)
    | 1
)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ``width``-word shingle, and the offsets of each text's hashes.

    Words are lowercased. A shorter text yields one shingle, and a text without words yields none.
    """
    words, text_indices = split_words(texts)
    encoded = pc.dictionary_encode(words)
    vocabulary = pc.utf8_lower(encoded.dictionary).to_numpy(zero_copy_only=False)
    word_counts = np.bincount(text_indices, minlength=len(texts))

    # Zero-pad after each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    word_hashes = pd.util.hash_array(vocabulary, categorize=False)
    padded[np.arange(len(words)) + width * text_indices] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for i in range(width):
        hashes = (hashes + padded[i : i + len(hashes)]) * _HASH_MULTIPLIER
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return hashes[
        concat_ranges(lengths_to_offsets(word_counts + width)[:-1], shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def compute_minhash(texts: pa.Array, width: int) -> pa.StructArray:
    """Compute each text's MinHash signature (``tokens``) and shingle count (``weight``).

    The probability that two texts match on a token is the Jaccard similarity of their shingles.
    """
    hashes, offsets = shingle_hashes(texts, width)
    weights = np.diff(offsets)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.zeros((len(texts), NUM_PERMUTATIONS), np.uint32)
    starts = offsets[:-1][weights > 0]
    minima = [np.minimum.reduceat(values * factor, starts) for factor in _PERMUTATIONS]
    min_hashes[weights > 0] = np.transpose(minima)
    tokens = ((min_hashes * _HASH_MULTIPLIER) >> np.uint64(48)).astype("<u2")
    columns = [pa.array([row.tobytes() for row in tokens], pa.binary()), weights]
    return pa.StructArray.from_arrays(columns, ["tokens", "weight"])


def intersection_sizes(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct elements each pair of sets shares; set ``i`` starts at ``offsets[i]``."""
    num_sets = len(offsets) - 1
    set_ids = np.repeat(np.arange(num_sets), np.diff(offsets))
    element_ids = pc.dictionary_encode(
        elements[offsets[0] : offsets[-1]]
    ).indices.to_numpy()
    entries = np.sort(element_ids.astype(np.int64) * num_sets + set_ids)
    element_ids, set_ids = np.divmod(entries[run_offsets(entries)[:-1]], num_sets)
    frequencies = np.bincount(element_ids)[element_ids]

    counts = np.zeros((num_sets, num_sets), np.int32)
    is_rare = (frequencies > 1) & (frequencies <= _MAX_SMALL_SET_COUNT)
    rare_element_ids = element_ids[is_rare]
    rare_set_ids = set_ids[is_rare]
    for lag in range(1, min(num_sets, _MAX_SMALL_SET_COUNT)):
        matches = np.flatnonzero(rare_element_ids[lag:] == rare_element_ids[:-lag])
        np.add.at(
            counts.ravel(),
            rare_set_ids[matches] * num_sets + rare_set_ids[matches + lag],
            np.int32(1),
        )
    counts = counts + counts.T

    is_common = frequencies > _MAX_SMALL_SET_COUNT
    column_offsets = run_offsets(element_ids[is_common])
    common_set_ids = set_ids[is_common]
    for start in range(0, len(column_offsets) - 1, _COLUMNS_PER_BLOCK):
        block_offsets = column_offsets[start : start + _COLUMNS_PER_BLOCK + 1]
        matrix = np.zeros((len(block_offsets) - 1, num_sets), np.float32)
        block_set_ids = common_set_ids[block_offsets[0] : block_offsets[-1]]
        matrix[
            np.repeat(np.arange(len(matrix)), np.diff(block_offsets)), block_set_ids
        ] = 1
        counts += (matrix.T @ matrix).astype(np.int32)
    np.fill_diagonal(counts, np.bincount(set_ids, minlength=num_sets))
    return counts
