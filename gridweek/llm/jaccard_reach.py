"""An exact size filter for large groups of documents that overlap heavily but fall below the Jaccard threshold.

Pages from one template, or two large near-duplicate clusters, share signatures, so every pair is a candidate.
However, a shingle exclusive to a document's component adds to the union with any document outside that component,
and never to the intersection. If ``exclusive`` of a document's ``size`` shingles are of this kind, a match requires

    size - exclusive >= threshold * (other_size + exclusive).

The largest ``other_size`` that satisfies this bound is the document's ``reach``. A document with ``reach < size``
is size-limited: it can only match smaller documents, so two size-limited documents never match each other.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from gridweek.llm.support.blocks import DocumentBlocks
from gridweek.llm.support.frames import StagingArea, broadcast_if_small
from gridweek.llm.support.ragged import Ragged, row_sums, find_run_offsets


@dataclass(frozen=True)
class ReachEstimator:
    """Computes an upper bound on the size of each document's matches, using ``sets_of`` to shingle the texts."""

    sets_of: Callable[[pa.ChunkedArray], Ragged]
    threshold: Fraction

    def measure(self, docs: DataFrame, max_block_bytes: int) -> DataFrame:
        """Return the ``size`` and ``reach`` of each ``doc_id``, given its ``text`` and current ``component_id``."""
        blocks = DocumentBlocks.of(docs, max_block_bytes, carried=["component_id"])
        shingles = blocks.ask(self._list_shingles, n_keys=2**64)
        shared_shingles = blocks.answer(
            shingles, _find_cross_component_shingles, n_columns=1
        )
        return blocks.finish(
            shared_shingles,
            self._largest_partners,
            "doc_id long, size long, reach long",
        )

    def _list_shingles(self, _block_id: int, docs: pa.Table) -> np.ndarray:
        sets = self.sets_of(docs["text"])
        component_ids = docs["component_id"].to_numpy().astype(np.uint64)[sets.owners]
        return _compute_component_ranges(sets.values, component_ids, component_ids)

    def _largest_partners(
        self, _block_id: int, docs: pa.Table, shared_shingles: np.ndarray
    ) -> tuple:
        sets = self.sets_of(docs["text"])
        n_shared = row_sums(np.isin(sets.values, shared_shingles[0]), sets.offsets)
        max_union_size = (
            n_shared * self.threshold.denominator // self.threshold.numerator
        )
        return docs["doc_id"], sets.lengths, max_union_size - (sets.lengths - n_shared)


def mark_open_members(members: DataFrame, scratch: StagingArea) -> DataFrame:
    """Add ``is_open`` so that it is true for at least one side of every cross-component match in a ``group``.

    The flag is false for size-limited members. It is also false for members of the heaviest component (by total
    ``load``, excluding size-limited members) whose size exceeds the reach of every size-limited member outside it.
    """
    is_size_limited = col("reach") < col("size")
    component_stats = members.groupBy("group", "component_id").agg(
        F.sum(when(~is_size_limited, col("load"))).alias("load"),
        F.max(when(is_size_limited, col("reach"))).alias("reach"),
    )
    heaviest = component_stats.groupBy("group").agg(
        expr("max(struct(load, component_id)).component_id AS heaviest")
    )
    outside_reach = expr("max(if(component_id = heaviest, 0, reach)) AS outside_reach")
    group_limits = scratch.stage(
        component_stats.join(heaviest, "group")
        .groupBy("group", "heaviest")
        .agg(outside_reach)
    )
    is_open = ~is_size_limited & expr(
        "component_id != heaviest OR size <= outside_reach"
    )
    return members.join(broadcast_if_small(group_limits), "group").withColumn(
        "is_open", is_open
    )


def _compute_component_ranges(
    keys: np.ndarray, min_ids: np.ndarray, max_ids: np.ndarray
) -> np.ndarray:
    """Return the distinct shingles in ascending order, each with its minimum and maximum component id."""
    order = np.argsort(keys)
    starts = find_run_offsets(keys[order])[:-1]
    min_ids = np.minimum.reduceat(min_ids[order], starts)
    max_ids = np.maximum.reduceat(max_ids[order], starts)
    return np.stack([keys[order[starts]], min_ids, max_ids])


def _find_cross_component_shingles(
    shingles: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    keys, min_ids, max_ids = _compute_component_ranges(*shingles)
    shared_idx = np.flatnonzero(
        (min_ids != max_ids)[np.searchsorted(keys, shingles[0])]
    )
    return shared_idx, shingles[:1, shared_idx]
