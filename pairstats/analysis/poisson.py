"""Deterministic seeded Poisson sampling, and a compact binary encoding for rows of counts."""

import numpy as np
import pyarrow as pa

# Means up to this limit use vectorized sampling from CDF tables that extend far beyond any count
# they can produce.
_MAX_TABULATED_MEAN = 100
_MAX_TABULATED_COUNT = 250


def _sample_uniform(seeds: np.ndarray, num_samples: int) -> np.ndarray:
    """Return the first ``num_samples`` SplitMix64 outputs for each seed, scaled to [0, 1)."""
    increments = np.arange(1, num_samples + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = seeds[:, None] + increments
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return (state >> np.uint64(11)) / 2.0**53


def sample_poisson(
    seeds: np.ndarray, means: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw a row of independent samples per mean; each row depends only on its seed and mean."""
    seeds = seeds.astype(np.uint64)
    samples = np.empty((len(means), num_samples), np.int64)
    for mean in np.unique(means[means <= _MAX_TABULATED_MEAN]):
        pmf = np.cumprod(
            np.append(np.exp(-mean), mean / np.arange(1, _MAX_TABULATED_COUNT))
        )
        mask = means == mean
        samples[mask] = np.searchsorted(
            np.cumsum(pmf), _sample_uniform(seeds[mask], num_samples)
        )
    for row in np.flatnonzero(means > _MAX_TABULATED_MEAN):
        samples[row] = np.random.default_rng(seeds[row]).poisson(
            means[row], num_samples
        )
    return samples


def pack_counts(counts: np.ndarray) -> pa.Array:
    """Encode each row as byte planes, least significant first, with trailing zeros stripped."""
    shifts = range(0, max(int(counts.max()).bit_length(), 1), 8)
    data = np.hstack([(counts >> shift).astype(np.uint8) for shift in shifts])
    return pa.array(data.view(f"S{data.shape[1]}").ravel().tolist(), pa.binary())


def unpack_counts(packed: pa.Array, row_length: int) -> np.ndarray:
    """Decode the output of :func:`pack_counts` into rows of ``row_length`` counts."""
    rows = packed.to_numpy(zero_copy_only=False)
    num_planes = max(map(len, rows)) // row_length + 1
    data = (
        rows.astype(f"S{num_planes * row_length}")
        .view(np.uint8)
        .reshape(len(rows), num_planes, row_length)
    )
    return sum(
        data[:, plane].astype(np.int64) << (8 * plane) for plane in range(num_planes)
    )
