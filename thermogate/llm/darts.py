"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element's hash seeds random points ("darts") in a weight-by-rank plane, averaging one per unit
cell. A dart hits a set if it lies below the set's weight for that element. Each dart is assigned to
one signature coordinate, and each coordinate keeps its minimum-rank hit. The probability that two
sets match in a coordinate equals their weighted Jaccard similarity.

Only the lowest-rank cells are evaluated, until all coordinates are filled. A set of total weight n
therefore needs about n + k log k hashes for k coordinates, instead of n * k.
"""

import math
from typing import NamedTuple

import numpy as np

from thermogate.llm.arrays import random_uint64, expand_runs

# Inverse CDF lookup table for Poisson(1), used to sample the number of darts per cell.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int8)
# Layout of a dart's 64 bits, most significant first: height in the cell, signature coordinate, rank in the cell.
_HEIGHT_BITS = 12
_COORDINATE_BITS = 16
_RANK_BITS = 36
_NO_HIT = np.iinfo(np.int64).max


class WeightedSets(NamedTuple):
    """Parallel arrays: set ``owners[i]`` contains 64-bit hash ``elements[i]`` with positive weight ``weights[i]``."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def strips(self) -> "WeightedSets":
        """Split each element into strips of weight at most 1, preserving weighted Jaccard similarity."""
        element_idx, strip_idx = expand_runs(np.ceil(self.weights).astype(np.int64))
        strip_weights = np.minimum(self.weights[element_idx] - strip_idx, 1)
        return WeightedSets(
            self.owners[element_idx],
            random_uint64(self.elements[element_idx], strip_idx),
            strip_weights,
        )


def dart_signatures(sets: WeightedSets, num_sets: int, length: int) -> np.ndarray:
    """Compute each set's signature: the low 16 bits of the minimum-rank dart in each of ``length`` coordinates."""
    set_ids, seeds, weights = sets.strips()
    ranks_per_iter = np.ceil(
        length * (math.log(length) + 1) / np.bincount(set_ids, weights)[set_ids]
    ).astype(np.int64)
    min_ranks = np.full((num_sets, length), _NO_HIT)
    iteration = 0
    while len(seeds):
        strip_idx, cell_ranks = expand_runs(ranks_per_iter)
        cell_ranks += iteration * ranks_per_iter[strip_idx]
        cell_hashes = random_uint64(seeds[strip_idx], cell_ranks)
        cell_idx, dart_idx = expand_runs(
            _POISSON_DART_COUNTS.take((cell_hashes >> 48).view(np.int64))
        )
        darts = random_uint64(cell_hashes[cell_idx], dart_idx)
        strip_idx = strip_idx[cell_idx]
        is_hit = darts >> (64 - _HEIGHT_BITS) < weights[strip_idx] * float(
            1 << _HEIGHT_BITS
        )
        darts = darts.view(np.int64)
        coordinates = (
            darts >> _RANK_BITS & (1 << _COORDINATE_BITS) - 1
        ) * length >> _COORDINATE_BITS
        dart_ranks = np.where(
            is_hit,
            cell_ranks[cell_idx] << _RANK_BITS | darts & (1 << _RANK_BITS) - 1,
            _NO_HIT,
        )
        np.minimum.at(
            min_ranks.reshape(-1), set_ids[strip_idx] * length + coordinates, dart_ranks
        )
        pending = np.flatnonzero((min_ranks == _NO_HIT).any(axis=1)[set_ids])
        set_ids = set_ids[pending]
        seeds = seeds[pending]
        weights = weights[pending]
        ranks_per_iter = ranks_per_iter[pending]
        iteration = iteration + 1
    return min_ranks.astype(np.uint16)
