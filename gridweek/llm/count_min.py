"""A distributed count-min sketch. Its width scales with the corpus, so it is never materialized on one node."""

from dataclasses import dataclass

import numpy as np

from gridweek.llm.support.ragged import find_run_offsets
from gridweek.llm.support.words import mix


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch of ``depth`` rows by ``width`` counters, indexed in row-major order and saturating at ``limit``.

    Each key increments one counter per row, and the minimum of those counters estimates its count. Hash collisions
    can only increase a counter, so they never cause an underestimate (Cormode and Muthukrishnan, 2005).
    """

    depth: int
    width: int
    limit: int = 2

    def sketch(self, keys: np.ndarray) -> np.ndarray:
        """Build a sparse sketch of one partition's keys: the indices and values of the non-zero counters."""
        counter_ids = np.concatenate(
            [np.sort(self._counters(keys, row)) for row in range(self.depth)]
        )
        run_offsets = find_run_offsets(counter_ids)
        return np.stack(
            [
                counter_ids[run_offsets[:-1]],
                np.minimum(np.diff(run_offsets), self.limit).astype(np.uint64),
            ]
        )

    def merge(self, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum concatenated sparse sketches that cover the same counter range.

        Return the input positions whose counter is saturated after merging, and the indices of those counters.
        """
        counter_ids, values = sketches
        offsets = (counter_ids - counter_ids.min()).view(np.int64)
        totals = np.zeros(offsets.max() + 1, np.uint32)
        np.add.at(totals, offsets, values.astype(np.uint32))
        saturated_positions = np.flatnonzero(totals[offsets] >= self.limit)
        return saturated_positions, sketches[:1, saturated_positions]

    def reaching_limit(self, keys: np.ndarray, saturated: np.ndarray) -> np.ndarray:
        """Return the positions of keys whose estimate reaches the limit, given sorted ``saturated`` counter indices."""
        positions = np.arange(len(keys) if len(saturated) else 0)
        for row in range(self.depth):
            counter_ids = self._counters(keys[positions], row)
            positions = positions[
                saturated.take(np.searchsorted(saturated, counter_ids), mode="clip")
                == counter_ids
            ]
        return positions

    def _counters(self, keys: np.ndarray, row: int) -> np.ndarray:
        return mix(keys + np.uint64(row)) % np.uint64(self.width) + np.uint64(
            row * self.width
        )
