"""Bounded top-k heaps of scored ids, filled one tile at a time and merged across tasks.

Entries are ordered by descending score, with ties broken by ascending id. This is a total order, so merging heaps
yields the global top k regardless of how the input was partitioned. Scores are arbitrary-precision integers.
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    raise_error,
    row_number,
    when,
)

_INT64_INFO = np.iinfo(np.int64)


class ScoreHeaps:
    """One min-heap per score range, each holding the top ``size`` entries between ``lowest`` and ``highest``."""

    def __init__(self, size: int, score_ranges: list[tuple[int | float, int | float]]):
        self._size = size
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in score_ranges]
        self.lowest, self.highest = np.array(score_ranges, object).reshape(-1, 2).T

    @classmethod
    def unbounded(cls, size: int, n_heaps: int) -> "ScoreHeaps":
        return cls(size, [(-math.inf, math.inf)] * n_heaps)

    def offer(
        self,
        heap_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Update each given heap from its row of ``scores`` where ``mask`` is true. Column ``ids`` must be ascending."""
        lower, upper = (
            _cast_bounds_to_score_dtype(scores, bounds[heap_indices, None])
            for bounds in (self.lowest, self.highest)
        )
        rows, columns = np.nonzero(mask & (scores >= lower) & (scores <= upper))
        order = np.argsort(-scores[rows, columns], kind="stable")
        order = order[np.argsort(rows[order], kind="stable")]
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < self._size]
        rows, columns = rows[top_k], columns[top_k]
        for entry in zip(
            heap_indices[rows].tolist(),
            scores[rows, columns].tolist(),
            ids[columns].tolist(),
        ):
            self.push(*entry)

    def entries(self) -> Iterator[tuple[int, int, int]]:
        """Return an iterator of ``(heap index, score, id)`` over all stored entries."""
        return (
            (heap_index, score, -negated_id)
            for heap_index, heap in enumerate(self._heaps)
            for score, negated_id in heap
        )

    def emptied(self) -> "ScoreHeaps":
        """Return new, empty heaps with the same capacity and the current score bounds."""
        return ScoreHeaps(self._size, list(zip(self.lowest, self.highest)))

    def push(self, heap_index: int, score: int, entry_id: int) -> None:
        """Add an entry within the heap's score range. Once the heap is full, its minimum becomes the lower bound."""
        heap = self._heaps[heap_index]
        (heapq.heappush if len(heap) < self._size else heapq.heappushpop)(
            heap, (score, -entry_id)
        )
        if len(heap) == self._size:
            self.lowest[heap_index] = heap[0][0]


def merge_heaps(entries: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Return the top ``size`` entries for each key, with a 1-based ``rank``.

    Each entry has a ``vec_id`` and a ``score``, encoded as a decimal string to avoid integer overflow. Spark applies
    the limit both before and after the shuffle.
    """
    score_str = col("score")
    is_negative = col("score").startswith("-")
    signed_length = when(is_negative, -length(score_str)).otherwise(length(score_str))
    sort_keys = (
        signed_length.desc(),
        when(~is_negative, score_str).desc(),
        score_str,
        "vec_id",
    )
    ranked = entries.withColumn(
        "rank", row_number().over(Window.partitionBy(keys).orderBy(*sort_keys))
    )
    return ranked.where(col("rank") <= size)


def score_to_long(score_col: str) -> Column:
    """Cast a column of decimal-string scores to long, raising an error on overflow."""
    overflow_error = raise_error(
        concat(lit("A score does not fit a long; choose a smaller scale: "), score_col)
    )
    return coalesce(col(score_col).try_cast("long"), overflow_error).alias(score_col)


def _cast_bounds_to_score_dtype(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Cast bounds to the dtype of the scores. Clipping is safe because ``int64`` scores never reach the type's limits."""
    return (
        bounds
        if scores.dtype == object
        else bounds.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
    )
