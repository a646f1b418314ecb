"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes, so they share a size band, within which their Hamming distance is bounded.
Each band hashes the features into groups, and each group into parts. With enough groups, at least one contains
no more than ``tolerated`` differences, so the two sets agree on all its other parts. A set emits a signature
for every such subset of each group's parts, which guarantees that similar sets share a signature.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from gridweek.llm.support.ragged import Ragged, lengths_to_offsets, ranges, row_sums
from gridweek.llm.support.words import mix

# A few extra groups make it unlikely that the features of a small set all hash to the same group.
_EXTRA_GROUPS = 4


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets. Each set has one entry per size band, and each entry has one row per group."""

    sets: np.ndarray
    bands: np.ndarray
    max_differences: np.ndarray
    offsets: np.ndarray
    values: np.ndarray
    filled: np.ndarray

    @property
    def entries(self) -> np.ndarray:
        """The entry index of each group."""
        return np.repeat(np.arange(len(self.sets)), np.diff(self.offsets))


@dataclass(frozen=True)
class PartEnum:
    """Generates signatures for a Jaccard similarity of at least ``threshold``.

    Each band has ``spare`` times as many groups as the guarantee requires. This lets a set skip its most
    frequent signatures, such as those from boilerplate.
    """

    threshold: Fraction
    parts: int = 3
    tolerated: int = 1
    spare: float = 1.5

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 <= self.tolerated < self.parts
            and self.spare >= 1
        ):
            raise ValueError(
                f"These settings cannot guarantee a shared signature: {self}"
            )

    def sign(self, sets: Ragged) -> Signatures:
        """Compute signatures for sets of distinct 64-bit hashes. Empty sets get no entry."""
        upper_bounds = self._band_tops(
            self._largest_partner(sets.lengths.max(initial=1))
        )
        set_indices, bands = self._entries(sets.lengths, upper_bounds)
        sizes = sets.lengths[set_indices]
        min_groups = (self._max_differences(2 * upper_bounds[bands]) + 1) / (
            self.tolerated + 1
        )
        n_groups = np.ceil(self.spare * min_groups).astype(np.int64) + _EXTRA_GROUPS
        offsets = lengths_to_offsets(n_groups)

        features = sets.take(set_indices).values
        part = mix(features) % np.repeat(self.parts * n_groups, sizes).view(np.uint64)
        part_hashes = np.zeros((offsets[-1], self.parts), np.uint64)
        np.add.at(
            part_hashes.reshape(-1),
            part.view(np.int64) + np.repeat(self.parts * offsets[:-1], sizes),
            features,
        )

        subsets = combinations(range(self.parts), self.parts - self.tolerated)
        projections = np.column_stack(
            [sum(part_hashes[:, part] for part in subset) for subset in subsets]
        )
        salts = mix(ranges(bands << 40, n_groups * projections.shape[1])).reshape(
            projections.shape
        )
        max_differences = self._max_differences(
            sizes + np.minimum(upper_bounds[bands], self._largest_partner(sizes))
        )
        return Signatures(
            set_indices,
            bands,
            max_differences,
            offsets,
            mix(projections ^ salts),
            projections != 0,
        )

    def rarest(
        self, signatures: Signatures, keys: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the flat positions of the signatures each set must probe to find all similar sets.

        This is a prefix filter: all sets use the same signature order, by ``counts`` and then ``keys``. Each takes
        the shortest prefix that its allowed differences cannot fully invalidate, so two similar sets both select
        their first shared signature. Signatures that occur only once cannot match and are omitted.
        """
        signatures_per_group = counts.shape[1]
        invalidation_costs = self._differences_to_spoil(signatures_per_group)
        singleton_costs = row_sums(
            invalidation_costs[(counts == 1).sum(axis=1)], signatures.offsets
        )
        candidate_entries = np.flatnonzero(
            singleton_costs <= signatures.max_differences
        )
        lengths = np.diff(signatures.offsets)[candidate_entries] * signatures_per_group
        positions = ranges(
            signatures.offsets[candidate_entries] * signatures_per_group, lengths
        )
        keys = keys.reshape(-1)[positions]
        counts = counts.reshape(-1)[positions]

        order = np.lexsort((keys, counts, np.repeat(candidate_entries, lengths)))
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        rank_in_group = (
            rank.reshape(-1, signatures_per_group)
            .argsort(axis=1)
            .argsort(axis=1)
            .reshape(-1)
        )
        cumulative_costs = lengths_to_offsets(
            np.diff(invalidation_costs)[rank_in_group[order]]
        )
        cost_limits = (
            cumulative_costs[lengths_to_offsets(lengths)[:-1]]
            + signatures.max_differences[candidate_entries]
        )
        selected = order[cumulative_costs[:-1] <= np.repeat(cost_limits, lengths)]
        return positions[selected[counts[selected] > 1]]

    def _entries(
        self, sizes: np.ndarray, upper_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each set to its own band and that of its largest possible match, as pairs use the larger set's band."""
        own_bands = np.searchsorted(upper_bounds, sizes)
        upper_bands = np.searchsorted(upper_bounds, self._largest_partner(sizes))
        non_empty = np.flatnonzero(sizes)
        cross_band = np.flatnonzero(upper_bands > own_bands)
        return np.concatenate([non_empty, cross_band]), np.concatenate(
            [own_bands[non_empty], upper_bands[cross_band]]
        )

    def _band_tops(self, max_size: int) -> np.ndarray:
        upper_bounds = [self._largest_partner(1)]
        while upper_bounds[-1] < max_size:
            upper_bounds.append(self._largest_partner(upper_bounds[-1] + 1))
        return np.array(upper_bounds)

    def _largest_partner(self, size):
        return size * self.threshold.denominator // self.threshold.numerator

    def _max_differences(self, combined_sizes: np.ndarray) -> np.ndarray:
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return combined_sizes * ratio.numerator // ratio.denominator

    def _differences_to_spoil(self, signatures_per_group: int) -> np.ndarray:
        """Return the minimum number of differences that can invalidate k of a group's signatures, for k from 0 to all."""
        parts_per_signature = self.parts - self.tolerated
        n_invalidated = [
            signatures_per_group
            - math.comb(self.parts - n_changed, parts_per_signature)
            for n_changed in range(self.tolerated + 2)
        ]
        return np.searchsorted(n_invalidated, np.arange(signatures_per_group + 1))
