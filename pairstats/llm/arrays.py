"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def portions(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split consecutive items into index ranges that exceed ``size`` by at most one item."""
    return pairwise(run_offsets(offsets[:-1] // size).tolist())


def to_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Much faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_characters(text: str, func: Callable[[str], int]) -> np.ndarray:
    """Map ``func`` over the characters of the text, calling it once per distinct character."""
    code_points = to_code_points(text)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup_table[distinct_points] = [func(chr(point)) for point in distinct_points]
    return lookup_table.take(code_points)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the words and each word's source text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch records sorted by the integer column ``key`` so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(combined[key].to_numpy())[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
