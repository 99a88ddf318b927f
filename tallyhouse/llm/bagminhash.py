"""Bags of word shingles, their weighted Jaccard similarity, and BagMinHash signatures (Ertl, 2018) that estimate it.

The weight of a shingle is the number of times that it occurs in the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import GOLDEN_GAMMA, TokenizedTexts, mix64, concat_ranges

# Bit width of a shingle hash; the remaining high bits of a sort key hold the text's index in the batch.
_SHINGLE_BITS = np.uint64(50)


class Bags(NamedTuple):
    """`count` multisets as flat arrays sorted by bag: bag `owners[i]` holds `elements[i]` with weight `weights[i]`."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.count).astype(np.int64)

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a bag index and hash per unit of weight, forming unweighted sets with the same Jaccard similarity."""
        unit_indices = concat_ranges(self.weights).astype(np.uint64)
        return np.repeat(self.owners, self.weights), mix64(
            np.repeat(self.elements, self.weights) + unit_indices * GOLDEN_GAMMA
        )


def shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Build bags of ASCII-lowercased word shingles for a small batch.

    A text with fewer than `shingle_size` words becomes a single shingle.
    """
    tokens = TokenizedTexts(pc.ascii_lower(texts))
    is_shingle_start = (
        concat_ranges(tokens.counts)
        <= np.maximum(tokens.counts - shingle_size, 0)[tokens.owners]
    )
    shingles = tokens.gram_hashes(shingle_size)[is_shingle_start] >> (
        np.uint64(64) - _SHINGLE_BITS
    )
    keys, weights = np.unique(
        _pack_keys(tokens.owners[is_shingle_start], shingles), return_counts=True
    )
    bag_indices = keys >> _SHINGLE_BITS
    return Bags(
        len(texts),
        bag_indices.astype(np.int64),
        keys ^ (bag_indices << _SHINGLE_BITS),
        weights,
    )


def intersection_weights(left: Bags, right: Bags) -> np.ndarray:
    """Return the intersection weight of each bag in `left` with the bag at the same index in `right`."""
    keys = _pack_keys(left.owners, left.elements), _pack_keys(
        right.owners, right.elements
    )
    _, left_indices, right_indices = np.intersect1d(
        *keys, assume_unique=True, return_indices=True
    )
    return np.bincount(
        left.owners[left_indices],
        np.minimum(left.weights[left_indices], right.weights[right_indices]),
        left.count,
    )


def signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Compute `num_hashes` hashes per bag, with a collision probability equal to the weighted Jaccard similarity.

    Every element has one Poisson process per unit of weight, whose points map to random signature components. Each
    component keeps the earliest point among the units in the bag. Rather than being simulated individually, the
    processes for units (0, 1], (1, 2], (2, 4], (4, 8] and so on are merged into one per level, at their summed rate,
    and each point is assigned to one of the level's units. A process stops at the first point too late to update any
    component. The cost is therefore logarithmic in the weight, and most elements of a large bag draw a single point.
    """
    level_counts = np.frexp(bags.weights - 1)[1].astype(np.int64) + 1
    element_indices = np.repeat(np.arange(len(level_counts)), level_counts)
    levels = concat_ranges(level_counts)
    lower_bounds = (1 << levels) >> 1
    rates = (1 << levels) - lower_bounds
    remaining_weights = bags.weights[element_indices] - lower_bounds
    bag_indices = bags.owners[element_indices]
    seeds = mix64(mix64(bags.elements[element_indices]) + levels.astype(np.uint64))

    min_times = np.full(bags.count * num_hashes, np.inf)
    signature_hashes = np.zeros(bags.count * num_hashes, np.uint64)
    active = np.arange(len(seeds))
    last_times = np.zeros(len(seeds))
    num_drawn = 0
    while len(active):
        draw_indices = np.arange(
            num_drawn, num_drawn + num_drawn // 2 + 1, dtype=np.uint64
        )
        point_hashes = mix64(seeds[active] + draw_indices[:, None] * GOLDEN_GAMMA)
        interarrival_times = (
            -np.log(((point_hashes >> np.uint64(11)) + 0.5) / 2**53) / rates[active]
        )
        arrival_times = last_times + np.cumsum(interarrival_times, axis=0)
        random_bits = (mix64(point_hashes) >> np.uint64(1)).astype(np.int64)
        is_in_bag = ((random_bits >> 31) & (rates[active] - 1)) < remaining_weights[
            active
        ]
        components = (
            bag_indices[active] * num_hashes + (random_bits & 0x7FFFFFFF) % num_hashes
        )[is_in_bag]
        candidate_times = arrival_times[is_in_bag]
        np.minimum.at(min_times, components, candidate_times)
        is_earliest = min_times[components] == candidate_times
        signature_hashes[components[is_earliest]] = point_hashes[is_in_bag][is_earliest]

        is_still_active = (
            arrival_times[-1]
            < min_times.reshape(-1, num_hashes).max(axis=1)[bag_indices[active]]
        )
        active = active[is_still_active]
        last_times = arrival_times[-1][is_still_active]
        num_drawn = num_drawn + len(draw_indices)
    return signature_hashes.reshape(-1, num_hashes)


def _pack_keys(bag_indices: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return (bag_indices.astype(np.uint64) << _SHINGLE_BITS) | shingles
