"""Verify candidate groups on their full shingle sets, in tiles that each fit in one task.

An oversized group is split into slices. Each slice is first verified together with two anchors, the group's
lowest id and its most typical member, which connects a cluster of near-duplicates in linear time. After that, only
"open" members are compared with all slices: those outside the group's largest component or, if there are fewer
of them, those that a size filter cannot prune. In both cases, no edge between two components is missed.

Slices that need comparing are written once and read by the tasks that compare them. Each text is therefore
shuffled once per group it belongs to, regardless of how many slices the group has.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    size,
    struct,
)

from gridweek.llm.jaccard_reach import ReachEstimator, mark_open_members
from gridweek.llm.support.components import connected_components
from gridweek.llm.support.frames import StagingArea, broadcast_if_small
from gridweek.llm.support.ordering import with_running_totals
from gridweek.llm.support.ragged import (
    Ragged,
    ddl_to_arrow_schema,
    map_chunks,
    lengths_to_offsets,
    ranges,
    find_run_offsets,
)
from gridweek.llm.support.words import (
    WordSpans,
    ascii_lower,
    hash_windows,
    get_window_starts,
)

# Each document counts as at least this many bytes, which bounds the dimensions of a tile's intersection matrix.
_MIN_DOC_LOAD = 4096
_SHINGLES_PER_MATMUL = 4096
_BYTES_PER_DICTIONARY = 1 << 17
# Up to this many open slices, comparing them directly is cheaper than estimating their reach for the size filter.
_SMALL_GROUP_SLICES = 4
_PARTNERS_PER_TASK = 64


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Ragged:
    """Return each text's distinct lowercased word shingle hashes. Fewer than ``width`` words form one shingle."""
    padded, starts = _prepare_shingle_windows(
        WordSpans.of(ascii_lower(Ragged.of(texts))).hashes(), width, filler=0
    )
    return _deduplicate_shingles(hash_windows(padded, starts.values, width), starts)


def build_exact_shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Ragged:
    """Like ``shingle_sets``, but return collision-free shingle ids that are only comparable within these texts."""
    padded, starts = _prepare_shingle_windows(
        WordSpans.of(ascii_lower(Ragged.of(texts))).coded()[0], width, filler=-1
    )
    word_ids = np.column_stack(
        [padded[starts.values + offset] for offset in range(width)]
    ).reshape(-1)
    shingle_ids = (
        Ragged(word_ids, width * np.arange(len(starts.values) + 1))
        .to_binary()
        .dictionary_encode()
        .indices
    )
    return _deduplicate_shingles(shingle_ids.to_numpy().copy(), starts)


def count_distinct_shingles(texts: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return the ``build_exact_shingle_sets`` sizes, using small batches so the dictionaries fit in the CPU cache."""
    batch_ids = np.cumsum(Ragged.of(texts).lengths) // _BYTES_PER_DICTIONARY
    return np.concatenate(
        [
            build_exact_shingle_sets(texts[a:b], width).lengths
            for a, b in pairwise(find_run_offsets(batch_ids))
        ]
    )


@dataclass(frozen=True)
class CandidateVerifier:
    """Verifies a materialized table of ``doc_id``, ``text``, ``typicality`` and an array of candidate ``groups``."""

    shingle_words: int
    threshold: Fraction
    slice_bytes: int
    max_block_bytes: int

    def components(self, texts: DataFrame, staging: StagingArea) -> DataFrame:
        """Return ``doc_id`` and ``component_id`` for each document that is connected to a smaller id."""
        members = _explode_group_members(texts)
        anchors = array(F.min("doc_id"), max_by("doc_id", "typicality")).alias(
            "anchors"
        )
        group_sizes = members.groupBy("group").agg(
            self._slices("load").alias("slices"), anchors
        )
        large_groups = staging.stage(group_sizes.where("slices > 1"))
        slice_ids_expr = """CASE WHEN slices IS NULL THEN array(0L)
            WHEN array_contains(anchors, doc_id) THEN sequence(0L, slices - 1)
            ELSE array(pmod(xxhash64(doc_id), slices)) END"""
        with_anchors = members.join(broadcast_if_small(large_groups), "group", "left")
        edges = staging.stage(
            self._within_tiles(
                with_anchors.withColumn("tile", explode(expr(slice_ids_expr))),
                _SPANNING_EDGES_REPORT,
            )
        )
        initial_components = connected_components(edges, staging)
        if large_groups.count() == 0:
            return initial_components

        large_group_members = (
            members.drop("text")
            .join(broadcast_if_small(large_groups), "group", "left_semi")
            .join(initial_components, "doc_id", "left")
        )
        large_group_members = staging.stage(
            large_group_members.withColumn(
                "component_id", coalesce("component_id", "doc_id")
            )
        )
        component_loads = large_group_members.groupBy("group", "component_id").agg(
            F.sum("load").alias("load")
        )
        largest_components = component_loads.groupBy("group").agg(
            F.max(struct("load", "component_id"))["component_id"].alias("core"),
            ceil(F.max("load") / self.slice_bytes).alias("closed_slices"),
            ceil((F.sum("load") - F.max("load")) / self.slice_bytes).alias(
                "open_slices"
            ),
        )
        largest_components = staging.stage(largest_components.where("open_slices > 0"))
        max_open_slices = largest_components.agg(F.max("open_slices")).first()[0]
        if max_open_slices is None:
            return initial_components

        unresolved = large_group_members.join(
            broadcast_if_small(largest_components), "group"
        ).withColumn("is_open", expr("component_id != core"))
        if max_open_slices > _SMALL_GROUP_SLICES:
            unresolved = self._pooled(
                self._narrowed(unresolved, texts, staging), staging
            )
        edges = self._between_slices(unresolved, texts, _SPANNING_EDGES_REPORT, staging)
        return connected_components(
            staging.stage(edges.union(initial_components).distinct()), staging
        )

    def all_links(self, texts: DataFrame, staging: StagingArea) -> DataFrame:
        """Return each similar pair once, as ``doc_id``, the smaller ``linked_id`` and their ``similarity``."""
        members = _explode_group_members(texts)
        group_sizes = staging.stage(
            members.groupBy("group").agg(self._slices("load").alias("open_slices"))
        )
        with_sizes = members.join(group_sizes, "group").selectExpr(
            "*", "0L AS closed_slices", "true AS is_open", "0L AS tile"
        )
        small_group_edges = self._within_tiles(
            with_sizes.where("open_slices = 1"), _ALL_EDGES_REPORT
        )
        large_group_edges = self._between_slices(
            with_sizes.where("open_slices > 1").drop("text"),
            texts,
            _ALL_EDGES_REPORT,
            staging,
        )
        return small_group_edges.union(large_group_edges).distinct()

    def _narrowed(
        self, unresolved: DataFrame, texts: DataFrame, staging: StagingArea
    ) -> DataFrame:
        """In groups with many open members, reselect them with the size filter if that gives fewer open slices."""
        large_group_members = unresolved.where(col("open_slices") > _SMALL_GROUP_SLICES)
        components = staging.stage(
            large_group_members.select("doc_id", "component_id").distinct()
        )
        estimator = ReachEstimator(
            partial(shingle_sets, width=self.shingle_words), self.threshold
        )
        reach_estimates = estimator.measure(
            texts.join(broadcast_if_small(components), "doc_id"), self.max_block_bytes
        )
        flagged = mark_open_members(
            large_group_members.join(
                broadcast_if_small(staging.stage(reach_estimates)), "doc_id"
            ),
            staging,
        )
        group_sizes = flagged.groupBy("group", col("open_slices").alias("open_before"))
        group_sizes = group_sizes.agg(*self._open_and_closed_slices())
        reduced_groups = broadcast_if_small(
            staging.stage(group_sizes.where("open_slices < open_before"))
        )
        reduced_members = (
            flagged.drop("open_slices", "closed_slices")
            .join(reduced_groups, "group")
            .where("open_slices > 0")
        )
        return unresolved.join(reduced_groups, "group", "left_anti").unionByName(
            reduced_members.select(unresolved.columns)
        )

    def _pooled(self, unresolved: DataFrame, staging: StagingArea) -> DataFrame:
        """Merge groups that share members when that needs fewer tiles than verifying them separately."""
        members = staging.stage(
            unresolved.select(
                "group", "doc_id", "load", "is_open", "open_slices", "closed_slices"
            )
        )
        first_group = F.min("group").over(Window.partitionBy("doc_id"))
        group_edges = (
            members.select("group", first_group.alias("first"))
            .where("group > first")
            .distinct()
        )
        pools = connected_components(
            staging.stage(group_edges.toDF("doc_id", "linked_id")), staging
        ).toDF("group", "pool")
        members = members.join(broadcast_if_small(pools), "group", "left")
        members = members.withColumn("pool", coalesce("pool", "group"))

        tile_count_expr = "open_slices * (open_slices + closed_slices)"
        unmerged_tiles = (
            members.selectExpr("pool", "group", f"{tile_count_expr} AS tiles")
            .distinct()
            .groupBy("pool")
        )
        pool_members = members.groupBy("pool", "doc_id", "load").agg(
            bool_or("is_open").alias("is_open")
        )
        pool_sizes = pool_members.groupBy("pool").agg(*self._open_and_closed_slices())
        pool_sizes = pool_sizes.join(
            unmerged_tiles.agg(F.sum("tiles").alias("tiles_apart")), "pool"
        ).where(f"{tile_count_expr} < tiles_apart")
        pools_to_merge = broadcast_if_small(staging.stage(pool_sizes))
        merged_members = (
            pool_members.join(pools_to_merge, "pool")
            .withColumn("group", col("pool"))
            .select(members.columns)
        )
        return members.join(pools_to_merge, "pool", "left_anti").unionByName(
            merged_members
        )

    def _slices(self, load_expr: str) -> Column:
        return ceil(F.sum(expr(load_expr)) / self.slice_bytes)

    def _open_and_closed_slices(self) -> tuple[Column, Column]:
        n_open = self._slices("if(is_open, load, 0)")
        n_closed = self._slices("if(is_open, 0, load)")
        return n_open.alias("open_slices"), n_closed.alias("closed_slices")

    def _within_tiles(self, tiled_members: DataFrame, report: "_Report") -> DataFrame:
        """Compare all pairs of members within each ``tile`` of each group."""

        def verify_chunk(chunk: pa.RecordBatch) -> list[np.ndarray]:
            docs = chunk["docs"].flatten()
            ids = docs.field("doc_id").to_numpy()
            sets = build_exact_shingle_sets(docs.field("text"), self.shingle_words)
            bounds = pairwise(
                lengths_to_offsets(chunk["docs"].value_lengths().to_numpy())
            )
            edges = [
                self._links(ids, sets, np.arange(start, end), report)
                for start, end in bounds
            ]
            return [np.concatenate(column) for column in zip(*edges)]

        tiles = tiled_members.groupBy("group", "tile").agg(
            collect_list(struct("doc_id", "text")).alias("docs")
        )
        return map_chunks(
            tiles.where(size("docs") > 1).select("docs"), verify_chunk, report.fields
        )

    def _between_slices(
        self,
        members: DataFrame,
        texts: DataFrame,
        report: "_Report",
        staging: StagingArea,
    ) -> DataFrame:
        """Compare each open slice with itself and every later slice of its group. Closed slices are ordered last."""
        groups = members.selectExpr(
            "group", "open_slices", "open_slices + closed_slices AS weight"
        ).distinct()
        groups = staging.stage(
            with_running_totals(
                groups.withColumnRenamed("group", "key"), ["key"], staging
            )
        )
        local_slice_expr = "if(is_open, pmod(xxhash64(doc_id), open_slices), open_slices + pmod(xxhash64(doc_id), closed_slices))"
        assignments = members.join(
            broadcast_if_small(groups.selectExpr("key AS group", "before")), "group"
        )
        assignments = broadcast_if_small(
            staging.stage(
                assignments.selectExpr(
                    "doc_id", f"before + {local_slice_expr} AS slice"
                )
            )
        )
        slice_store = staging.shelve(
            texts.select("doc_id", "text")
            .join(assignments, "doc_id")
            .hint("rebalance", "slice")
        )
        schema = ddl_to_arrow_schema(report.fields)

        def compare_slices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for task in (task for batch in batches for task in batch.to_pylist()):
                left_docs = slice_store.read(task["slice"])
                for right_slice in (
                    range(task["start"], task["end"]) if left_docs.num_rows else ()
                ):
                    docs = (
                        left_docs
                        if right_slice == task["slice"]
                        else pa.concat_tables(
                            [left_docs, slice_store.read(right_slice)]
                        )
                    )
                    sets = build_exact_shingle_sets(docs["text"], self.shingle_words)
                    edges = self._links(
                        docs["doc_id"].to_numpy(), sets, np.arange(len(docs)), report
                    )
                    yield pa.record_batch(list(edges), schema=schema)

        open_slices_expr = (
            "explode(sequence(before, before + open_slices - 1)) AS slice"
        )
        open_slices = groups.selectExpr(open_slices_expr, "before + weight AS end")
        tasks = open_slices.selectExpr(
            "*", f"explode(sequence(slice, end - 1, {_PARTNERS_PER_TASK})) AS start"
        )
        tasks = tasks.withColumn("end", least("end", col("start") + _PARTNERS_PER_TASK))
        n_tiles = groups.agg(expr("sum(open_slices * weight)")).first()[0] or 0
        parallelism = groups.sparkSession.sparkContext.defaultParallelism
        return tasks.repartition(
            max(parallelism, n_tiles // _PARTNERS_PER_TASK**2)
        ).mapInArrow(compare_slices, report.fields)

    def _links(
        self, ids: np.ndarray, sets: Ragged, rows: np.ndarray, report: "_Report"
    ) -> tuple:
        """Find the pairs among ``rows`` that meet the Jaccard threshold and return them in the ``report`` format."""
        rows = rows[np.argsort(ids[rows])]
        tile = sets.take(rows)
        intersection = _compute_intersection_sizes(tile)
        union = np.add.outer(tile.lengths, tile.lengths) - intersection
        linked = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        return report.of(ids[rows], linked, intersection / union)


def _prepare_shingle_windows(
    words: Ragged, width: int, filler: int
) -> tuple[np.ndarray, Ragged]:
    """Pad short, non-empty texts to one full shingle and return the padded words and shingle start positions."""
    offsets = lengths_to_offsets(
        np.where(words.lengths > 0, np.maximum(words.lengths, width), 0)
    )
    padded = np.full(offsets[-1], filler, words.values.dtype)
    padded[ranges(offsets[:-1], words.lengths)] = words.values
    return padded, get_window_starts(offsets, width)


def _deduplicate_shingles(shingles: np.ndarray, starts: Ragged) -> Ragged:
    for start, end in pairwise(starts.offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = find_run_offsets(shingles, starts.owners)[:-1]
    return Ragged(
        shingles[distinct_indices], np.searchsorted(distinct_indices, starts.offsets)
    )


def _explode_group_members(texts: DataFrame) -> DataFrame:
    load = greatest(octet_length("text"), lit(_MIN_DOC_LOAD)).alias("load")
    return texts.select(
        explode("groups").alias("group"), "doc_id", "text", "typicality", load
    )


def _compute_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared shingles (off-diagonal entries only)."""
    order = np.argsort(sets.values)
    run_offsets = find_run_offsets(sets.values[order])
    postings = Ragged(sets.owners[order], run_offsets).take(
        np.flatnonzero(np.diff(run_offsets) > 1)
    )
    intersection = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(postings), _SHINGLES_PER_MATMUL):
        batch = postings.take(
            np.arange(start, min(start + _SHINGLES_PER_MATMUL, len(postings)))
        )
        incidence = np.zeros((len(batch), len(sets)), np.float32)
        incidence[batch.owners, batch.values] = 1
        intersection += (incidence.T @ incidence).astype(np.int64)
    return intersection


def _get_spanning_edges(
    ids: np.ndarray, linked: np.ndarray, _similarity: np.ndarray
) -> tuple:
    """Return one edge per non-root document, to the smallest id in its connected component within the tile."""
    roots = rows = np.arange(len(ids))
    while not np.array_equal(
        next_roots := roots[np.where(linked, roots, roots[:, None]).min(axis=1)], roots
    ):
        roots = next_roots
    return ids[roots < rows], ids[roots[roots < rows]]


def _get_all_edges(
    ids: np.ndarray, linked: np.ndarray, similarity: np.ndarray
) -> tuple:
    larger, smaller = np.nonzero(np.tril(linked, -1))
    return ids[larger], ids[smaller], similarity[larger, smaller]


@dataclass(frozen=True)
class _Report:
    """A function that selects a tile's output edges, and the DDL schema of its result."""

    of: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple]
    fields: str


_SPANNING_EDGES_REPORT = _Report(_get_spanning_edges, "doc_id long, linked_id long")
_ALL_EDGES_REPORT = _Report(
    _get_all_edges, "doc_id long, linked_id long, similarity double"
)
