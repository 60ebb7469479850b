"""Word shingle bags (multisets) and signatures that estimate their weighted Jaccard similarity.

The signatures follow Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018). Each
unit of a shingle's weight has a rate-1 Poisson process whose points are assigned to random
signature components. A component's value is the arrival time of its first point, so the
probability that two bags match in a component is exactly their similarity.

A shingle's processes form a binary tree. Each node covers a range of weight levels and is split
only if its first point arrives early enough to affect the signature.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wirelake.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Times are integer ticks, so cumulative sums are exact and results do not depend on batching.
_TICKS_PER_UNIT = 2**36
_INFINITE_TIME = np.iinfo(np.int64).max
_COMPONENT_BITS = 24
_BAGS_PER_BATCH = 64


@dataclass(frozen=True)
class Bags:
    """Each text's distinct `shingles` as sorted hashes, with their counts as `weights`."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Bags":
        """Build bags of `width`-word shingles. A shorter or empty text yields one shingle."""
        words = Words(texts)
        word_counts = np.diff(words.offsets)
        padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
        rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift:][: len(rolling_hashes)]

        sizes = np.diff(padded_offsets) - width + 1
        shingles = mix64(rolling_hashes.take(concat_ranges(padded_offsets[:-1], sizes)))
        offsets = lengths_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = np.append(True, shingles[1:] != shingles[:-1])
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        weights = np.diff(run_starts, append=len(shingles))
        return cls(shingles[run_starts], weights, np.searchsorted(run_starts, offsets))

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a distinct hash for each occurrence of each shingle, and per-bag offsets.

        The number of hashes that two bags share is the size of their multiset intersection.
        """
        occurrence_idx = concat_ranges(0, self.weights).astype(np.uint64)
        return np.repeat(
            self.shingles, self.weights
        ) + occurrence_idx * GOLDEN_GAMMA, lengths_to_offsets(self.sizes())


def compute_signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Compute one signature row of `num_components` values for each bag.

    Points are sampled up to a time limit that fills every component for nearly all bags. The
    remaining bags are retried with the limit doubled. The result does not depend on these limits.
    """
    signatures = np.empty((len(bags.offsets) - 1, num_components), np.int64)
    time_limits = (
        int(num_components * (math.log(num_components) + 3) * _TICKS_PER_UNIT)
        // bags.sizes()
        + 1
    )
    pending = np.arange(len(signatures))
    while len(pending):
        for start in range(0, len(pending), _BAGS_PER_BATCH):
            batch = pending[start : start + _BAGS_PER_BATCH]
            signatures[batch] = _find_first_points(
                bags, batch, time_limits[batch], num_components
            )
        pending = pending[signatures[pending].max(axis=1) > time_limits[pending]]
        time_limits *= 2
    return signatures


def _draw_random(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at the given index in each seed's pseudorandom stream."""
    return mix64(seeds + (indices + 1).view(np.uint64) * GOLDEN_GAMMA)


def _exponential_waiting_times(draws: np.ndarray) -> np.ndarray:
    """Convert draws to exponential waiting times with mean `_TICKS_PER_UNIT`.

    The low bits are skipped because they select the signature component.
    """
    uniform = ((draws >> _COMPONENT_BITS).view(np.int64) + 0.5) * 2.0 ** (
        _COMPONENT_BITS - 64
    )
    return (np.log(uniform) * -_TICKS_PER_UNIT).astype(np.int64)


def _find_units_within_limit(
    shingles: np.ndarray, weights: np.ndarray, time_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (shingle index, level, time) for weight units whose first point is within the limit."""
    # The root nodes cover weight levels 0, 1, 2 to 3, 4 to 7, and so on.
    root_counts = np.frexp(weights - 1)[1] + 1
    shingle_idx = np.repeat(np.arange(len(shingles)), root_counts)
    low = (1 << concat_ranges(0, root_counts)) >> 1
    width = np.maximum(low, 1)
    time = _exponential_waiting_times(_draw_random(shingles[shingle_idx], low)) // width
    leaves = []
    while len(shingle_idx):
        in_bounds = (low < weights[shingle_idx]) & (time <= time_limits[shingle_idx])
        is_leaf = in_bounds & (width == 1)
        is_internal = in_bounds & (width > 1)
        leaves.append((shingle_idx[is_leaf], low[is_leaf], time[is_leaf]))
        shingle_idx = shingle_idx[is_internal]
        low = low[is_internal]
        half = width[is_internal] // 2
        time = time[is_internal]
        # A random child inherits the parent's first point; the other adds a new waiting time to it.
        draws = _draw_random(shingles[shingle_idx], low + half)
        in_lower = draws & 1 == 0
        sibling_time = time + _exponential_waiting_times(draws) // half
        time = np.append(
            np.where(in_lower, time, sibling_time),
            np.where(in_lower, sibling_time, time),
        )
        shingle_idx = np.tile(shingle_idx, 2)
        low = np.append(low, low + half)
        width = np.tile(half, 2)
    return tuple(map(np.concatenate, zip(*leaves, strict=True)))


def _find_first_points(
    bags: Bags, batch: np.ndarray, time_limits: np.ndarray, num_components: int
) -> np.ndarray:
    """Return each component's first arrival time for the bags indexed by `batch`.

    Only values within the bag's time limit are final.
    """
    shingle_counts = np.diff(bags.offsets)[batch]
    positions = concat_ranges(bags.offsets[batch], shingle_counts)
    bag_idx = np.repeat(np.arange(len(batch)), shingle_counts)
    shingle_idx, level, time = _find_units_within_limit(
        bags.shingles[positions], bags.weights[positions], time_limits[bag_idx]
    )
    bag_idx = bag_idx[shingle_idx]
    seed = _draw_random(~bags.shingles[positions[shingle_idx]], level)

    min_times = np.full(len(batch) * num_components, _INFINITE_TIME)
    while len(bag_idx):
        # Sample each process's expected number of remaining points in one step.
        num_points = (time_limits[bag_idx] - time) // _TICKS_PER_UNIT + 1
        offsets = lengths_to_offsets(num_points)
        draws = _draw_random(np.repeat(seed, num_points), concat_ranges(0, num_points))
        elapsed = lengths_to_offsets(_exponential_waiting_times(draws))
        base_time = time - elapsed[offsets[:-1]]
        scaled_component = (
            draws.view(np.int64) & (2**_COMPONENT_BITS - 1)
        ) * num_components
        flat_idx = np.repeat(bag_idx * num_components, num_points) + (
            scaled_component >> _COMPONENT_BITS
        )
        np.minimum.at(
            min_times, flat_idx, np.repeat(base_time, num_points) + elapsed[:-1]
        )

        time = base_time + elapsed[offsets[1:]]
        seed = seed + num_points.view(np.uint64) * GOLDEN_GAMMA
        is_active = time <= time_limits[bag_idx]
        bag_idx = bag_idx[is_active]
        seed = seed[is_active]
        time = time[is_active]
    return min_times.reshape(len(batch), num_components)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per row and band. Equal values in the same band give equal keys."""
    component_idx = np.arange(signatures.shape[1])
    hashes = _draw_random(mix64(signatures.view(np.uint64)), component_idx)
    return hashes.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
