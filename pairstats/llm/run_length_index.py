"""A run-length Burrows-Wheeler index of one shard of strings (Gagie, Navarro and Prezza 2020).

The Burrows-Wheeler transform (BWT) lists the symbol before each suffix, in sorted suffix order.
Repetitive text produces long runs of the same symbol. Instead of the full BWT and suffix array, the
index stores the runs and a suffix array sample at each end of a run, and compares text only at
those samples. It still holds the shard's text, and both construction and queries allocate arrays
of that length.
"""

import numpy as np

from pairstats.llm.arrays import lengths_to_offsets, run_offsets

# Symbols are byte values plus one, reserving 0 as the string terminator.
_LETTER_BITS = 9
_LETTERS_PER_WORD = 4


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys and return them with their original indices.

    The indices are packed into the low bits of the keys when they fit, which is twice as fast.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort((keys << index_bits) | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size, prefix_len = len(symbols), 4
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_len, np.int64)]
    )
    keys = sum(
        padded[i : i + size] << (_LETTER_BITS * (prefix_len - 1 - i))
        for i in range(prefix_len)
    )
    ranks = np.zeros(size + 1, np.int64)
    rows = tied_suffixes = np.arange(size)
    while len(tied_suffixes):
        keys, order = _sort_with_indices(keys)
        group_offsets = run_offsets(keys)
        group_sizes = np.diff(group_offsets)
        tied_suffixes = tied_suffixes[order]
        new_ranks = np.repeat(rows[group_offsets[:-1]] + 1, group_sizes)
        ranks[tied_suffixes] = new_ranks
        still_tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        rows = rows[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = new_ranks[still_tied] * (size + 1) + ranks[tied_suffixes + prefix_len]
        prefix_len *= 2
    suffixes = np.empty(size, np.int64)
    suffixes[ranks[:-1] - 1] = np.arange(size)
    return suffixes


class RunLengthIndex:
    """A run-length encoded BWT: run ``letters``, ``lengths``, and ``first`` and ``last`` suffix."""

    def __init__(self, strings: list[bytes]):
        sizes = np.array([len(string) for string in strings])
        symbols = np.frombuffer(b"".join(strings), np.uint8).astype("<u2") + 1
        self.text = np.insert(symbols, np.cumsum(sizes), 0)
        self.offsets = lengths_to_offsets(sizes + 1)
        suffixes = suffix_array(self.text)
        bwt = self.text[suffixes - 1]
        run_bounds = run_offsets(bwt)
        self.letters = bwt[run_bounds[:-1]]
        self.lengths = np.diff(run_bounds)
        self.first = suffixes[run_bounds[:-1]]
        self.last = suffixes[run_bounds[1:] - 1]

    def matching_statistics(self, max_length: int) -> np.ndarray:
        """Return the length of the longest repeat starting at each position, within its string.

        The longest match is always with an adjacent suffix in the suffix array. Scanning the text
        backwards, a match grows by one symbol as long as that neighbour is in the same BWT run. At
        a run boundary the neighbour is the sampled end of the nearest run of the same symbol, and
        text is compared only there. Lengths are exact but capped at ``max_length``.
        """
        run_order = np.argsort(self.letters, kind="stable")
        size = len(self.text)
        last_samples = (self.last[run_order] - 1) % size
        first_samples = (self.first[run_order] - 1) % size
        boundary_lcp = self._common_lengths(
            last_samples[:-1], first_samples[1:], max_length
        )
        prev_lcp = self._stream(first_samples, np.concatenate([[0], boundary_lcp]))
        next_lcp = self._stream(last_samples, np.concatenate([boundary_lcp, [0]]))
        remaining_lengths = np.repeat(
            self.offsets[1:] - 1, np.diff(self.offsets)
        ) - np.arange(size)
        return np.minimum(
            np.maximum(prev_lcp, next_lcp), np.minimum(remaining_lengths, max_length)
        )

    def _stream(self, samples: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Extend the match at each sampled position backwards, up to the previous sample."""
        size = len(self.text)
        match_ends = np.full(size + 1, size)
        next_sample = np.full(size, size)
        match_ends[samples], next_sample[samples] = samples + lengths, samples
        return match_ends[np.minimum.accumulate(next_sample[::-1])[::-1]] - np.arange(
            size
        )

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Compute longest common prefix (LCP) lengths of suffix pairs, a machine word at a time."""
        padded = np.concatenate(
            [self.text, np.zeros(max_length + _LETTERS_PER_WORD, "<u2")]
        )
        words = np.ndarray(
            len(self.text) + max_length, "<u8", padded, strides=padded.strides
        )
        lengths = np.zeros(len(left), np.int64)
        active_pairs = np.arange(len(left))
        for offset in range(0, max_length, _LETTERS_PER_WORD):
            difference = (
                words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
            )
            trailing_zeros = np.bitwise_count((difference - np.uint64(1)) & ~difference)
            lengths[active_pairs] += trailing_zeros // (64 // _LETTERS_PER_WORD)
            active_pairs = active_pairs[difference == 0]
        return lengths

    def long_matches(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the ranges of positions at which a repeat of at least ``min_length`` symbols starts.

        Returns the string index, start offset and end offset of each range.
        """
        is_repeat_start = self.matching_statistics(min_length) == min_length
        starts, ends = (
            np.flatnonzero(np.diff(is_repeat_start, prepend=False)).reshape(-1, 2).T
        )
        string_indices = np.searchsorted(self.offsets, starts, "right") - 1
        return (
            string_indices,
            starts - self.offsets[string_indices],
            ends - self.offsets[string_indices],
        )
