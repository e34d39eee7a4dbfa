"""An impact-ordered inverted index over one block of integer vectors, with score-at-a-time search.

There is one posting list per dimension and sign, split into segments of equal quantized magnitude
(Anh and Moffat 2006). A query reads the segments of all lists in descending order of impact. Each
vector's score is bounded above by its accumulated contributions plus the maximum that the unread
segments can add.
"""

import numpy as np

from pairstats.llm.arrays import (
    lengths_to_offsets,
    portions,
    concat_ranges,
    run_offsets,
)

_LEVELS = 16

# Number of early-termination checks per search.
_PROOFS = 16

# Allows for floating-point rounding error in the bounds, which are summed as doubles.
_TOLERANCE = 1e-9

_INT64_INFO = np.iinfo(np.int64)


class ImpactIndex:
    """An inverted index over a matrix of row vectors. Score ties go to the lower row index."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions]
        bucket_widths = np.abs(vectors).max(axis=0, initial=0) // _LEVELS + 1
        list_ids = 2 * dimensions + (values < 0)
        segment_ids = list_ids * _LEVELS + (
            _LEVELS - 1 - np.abs(values) // bucket_widths[dimensions]
        )
        order = np.argsort(segment_ids, kind="stable")
        offsets = run_offsets(segment_ids[order])
        self.postings = rows[order]
        self.row_postings = np.count_nonzero(vectors, axis=1)
        self.starts = offsets[:-1]
        self.sizes = np.diff(offsets)
        self.dimensions = dimensions[order][self.starts]
        self.lowest = np.minimum.reduceat(values[order], self.starts).astype(float)
        self.highest = np.maximum.reduceat(values[order], self.starts).astype(float)

    def search(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` non-excluded rows, their scores, and the number of postings read.

        The exact scores of the current top candidates give a lower bound on the ``k``-th best
        score, and rows whose upper bound is below that threshold are pruned. The search terminates
        early once scoring the remaining candidates exactly is cheaper than reading more postings.
        """
        weights = query[self.dimensions]
        contribution_bounds = np.stack([weights * self.lowest, weights * self.highest])
        max_contributions = contribution_bounds.max(axis=0)
        impacts = np.abs(contribution_bounds).max(axis=0)
        segment_order = np.argsort(-impacts)[: np.count_nonzero(impacts)]
        posting_offsets = lengths_to_offsets(self.sizes[segment_order])
        error_margin = _TOLERANCE * impacts.sum()
        may_overflow = impacts.sum() > _INT64_INFO.max / 2

        def compute_exact_scores(rows: np.ndarray) -> np.ndarray:
            if not may_overflow:
                return self.vectors[rows] @ query
            unclipped_scores = self.vectors[rows].astype(object) @ query.astype(object)
            return unclipped_scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(
                np.int64
            )

        partial_bounds = np.where(excluded, -np.inf, error_margin)
        unread_counts = self.row_postings.copy()
        candidates = np.flatnonzero(~excluded)
        postings_read = 0
        step_size = posting_offsets[-1] // _PROOFS + 1
        for start, end in portions(posting_offsets, step_size):
            if len(candidates) <= max(2 * k, step_size / len(query)):
                break
            segments = segment_order[start:end]
            unread_segments = segment_order[end:]
            postings_read = posting_offsets[end]
            sizes = self.sizes[segments]
            rows = self.postings[concat_ranges(self.starts[segments], sizes)]
            partial_bounds += np.bincount(
                rows, np.repeat(max_contributions[segments], sizes), len(partial_bounds)
            )
            unread_counts -= np.bincount(rows, minlength=len(partial_bounds))

            # A row with n unread postings gains at most the sum of the top n per-dimension maxima.
            dimension_maxima = np.zeros(len(query))
            np.maximum.at(
                dimension_maxima,
                self.dimensions[unread_segments],
                max_contributions[unread_segments],
            )
            max_gains = np.append(0, np.cumsum(np.sort(dimension_maxima)[::-1]))
            threshold = np.sort(
                compute_exact_scores(np.argpartition(-partial_bounds, 2 * k)[: 2 * k])
            )[-k]
            if threshold > _INT64_INFO.min:
                candidates = np.flatnonzero(
                    partial_bounds + max_gains[unread_counts] >= threshold
                )

        scores = compute_exact_scores(candidates)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_k], scores[top_k], postings_read
