"""Minimizers: fingerprints of a string's sliding windows, often shared by adjacent windows.

A window's *anchor* is the minimum hash of its substrings of a given length (Schleimer, Wilkerson
and Aiken 2003). Identical windows have the same anchor regardless of position.
"""

import numpy as np

from pairstats.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_SIZE = 1 << 16

# Maximum windows per run. In periodic text, a run with one anchor would otherwise be unbounded.
MAX_RUN = 1024


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Minimizers:
    """Computes anchors of ``anchor_length`` bytes over sliding windows of ``window`` bytes."""

    def __init__(self, window: int, anchor_length: int):
        self._window = window
        self._anchor_length = anchor_length
        self._rising = _powers(_HASH_BASE, _CHUNK_SIZE + window)
        self._falling = _powers(pow(_HASH_BASE, -1, 1 << 64), _CHUNK_SIZE + window)

    def _chunk_runs(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and anchors of windows where the anchor changes value or position."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._rising[: len(data)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[self._anchor_length :] - prefix_sums[: -self._anchor_length]
        )
        hashes *= self._falling[: len(hashes)]
        minima = hashes = (
            (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_BASE)
        ).view(np.int64)
        span = 1
        hashes_per_window = self._window - self._anchor_length + 1
        while step := min(span, hashes_per_window - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        changes = (minima[1:] != minima[:-1]) | (
            minima[:-1] == hashes[: len(minima) - 1]
        )
        starts = np.union1d(
            np.flatnonzero(changes) + 1, boundaries.clip(0, len(minima) - 1)
        )
        return starts, minima[starts]

    def runs(self, strings: list[bytes]) -> tuple[np.ndarray, ...]:
        """Find runs of windows that share an anchor. Strings must be at least one window long.

        Returns each run's string index, start, end and anchor, and whether the anchor may repeat
        within the run. That flag is always set if the run contains two identical windows.
        """
        data = np.frombuffer(b"".join(strings), np.uint8)
        offsets = lengths_to_offsets([len(string) for string in strings])
        chunk_runs = []
        for chunk_start in range(0, len(data) - self._window + 1, _CHUNK_SIZE):
            chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + self._window - 1]
            starts, anchors = self._chunk_runs(chunk, offsets - chunk_start)
            chunk_runs.append([starts + chunk_start, anchors])
        starts, anchors = np.hstack(chunk_runs)
        string_ids = np.searchsorted(offsets, starts, "right") - 1
        limits = offsets[string_ids + 1] - self._window + 1
        ends = np.minimum(np.append(starts[1:], len(data)), limits)
        segments = np.stack(
            [
                string_ids,
                starts - offsets[string_ids],
                ends - offsets[string_ids],
                anchors,
            ]
        )
        string_ids, starts, ends, anchors = segments[:, starts < limits]

        merged_offsets = np.union1d(run_offsets(string_ids), run_offsets(anchors))
        first = merged_offsets[:-1]
        last = merged_offsets[1:] - 1
        num_splits = -((starts[first] - ends[last]) // MAX_RUN)
        first = np.repeat(first, num_splits)
        last = np.repeat(last, num_splits)
        starts = starts[first] + MAX_RUN * concat_ranges(0, num_splits)
        ends = np.minimum(starts + MAX_RUN, ends[last])
        return string_ids[first], starts, ends, anchors[first], last > first
