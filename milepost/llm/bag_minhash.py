"""BagMinHash (Ertl, 2018): signature components match with probability equal to the weighted Jaccard similarity.

Weights are discretised into unit levels, and every level that an element reaches has a Poisson process of
rate 1. Each point is assigned to a random component, which keeps its earliest point. Two bags match on a
component when that point comes from a level they share, and every level is equally likely to produce it.

Rather than being simulated individually, levels form a hierarchy whose upper nodes span 1, 1, 2, 4, ... levels.
Each node runs one process at the combined rate of its levels, and random bits assign each point to a level.
A process stops once it passes the bag's maximum component value, as it can no longer lower any component.
A bag of n elements thus costs about n + m log m points for m components, instead of n times m.
"""

from __future__ import annotations

import numpy as np

from milepost.llm.arrays import (
    SPLITMIX_INCREMENT,
    ragged_indices,
    mix64,
    seed_increments,
)
from milepost.llm.words import Bags

MAX_POINTS_PER_BATCH = 1 << 19


def compute_bag_signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Return a signature of `num_components` 32-bit values per bag. Weights must be positive integer level counts."""
    entries, depths = ragged_indices(np.frexp(bags.weights - 1)[1] + 1)
    levels_below = (1 << depths) >> 1
    spans = np.maximum(levels_below, 1)
    levels_reached = bags.weights[entries] - levels_below
    seeds = mix64(
        bags.elements[entries] + depths.astype(np.uint64) * SPLITMIX_INCREMENT
    )
    bag_ids = bags.owners[entries]

    min_arrivals = np.full((len(bags), num_components), np.inf)
    elapsed, num_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        steps = max(min(num_drawn // 2, MAX_POINTS_PER_BATCH // len(seeds)), 1)
        gap_bits = mix64(seeds + seed_increments(num_drawn, num_drawn + steps)[:, None])
        arrivals = -np.log(((gap_bits >> 12).view(np.int64) + 0.5) / 2.0**52)
        for arrival in arrivals:
            arrival += elapsed
            elapsed = arrival

        random_bits = mix64(gap_bits)
        within_weight = random_bits.view(np.int64) & (spans - 1) < levels_reached
        flat_indices = bag_ids * num_components + (
            (random_bits >> 40) * np.uint64(num_components) >> 24
        ).view(np.int64)
        np.minimum.at(
            min_arrivals.ravel(),
            flat_indices.ravel(),
            np.where(within_weight, arrivals / spans, np.inf).ravel(),
        )

        active = np.flatnonzero(elapsed / spans < min_arrivals.max(axis=1)[bag_ids])
        seeds, bag_ids, spans, levels_reached, elapsed = (
            column[active]
            for column in (seeds, bag_ids, spans, levels_reached, elapsed)
        )
        num_drawn += steps
    # Round to float32 to drop the low-order bits of the logarithms, which can differ between CPUs.
    return min_arrivals.astype(np.float32).view(np.uint32)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-length LSH bands and hash each one. Different bands never share a hash."""
    hashed = mix64(signatures + seed_increments(0, signatures.shape[1]))
    return hashed.reshape(len(signatures), num_bands, -1).sum(axis=2)
