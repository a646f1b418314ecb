"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are split into blocks of consecutive ids. A term is a signed dimension, and each block stores the maximum
of every term, which gives an upper bound on its scores. A query visits blocks in descending bound order, scores
each from its forward index, and stops once the bound falls below its k-th best score. Similarity between adjacent
vectors affects how much is pruned, but never the result.

Queries visit their blocks in rounds of increasing size. Within a round, each block is read once and scored
against all queries that have not pruned it in a single matrix product.

Blocks are stored once, in segments that also record their term maxima. Each task searches a stripe of segments
for one query batch in the same way, skipping segments that cannot improve any query's results. A query's initial
threshold is the k-th score in the segment covering its own id. The search shuffles only hits, so vectors are not
replicated for each batch-segment pair.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    lit,
    raise_error,
    size,
    transform,
    when,
)

from gridweek.llm.score_heaps import ScoreHeaps, score_to_long, merge_heaps
from gridweek.llm.support.frames import StagingArea, deduplicate_by_id
from gridweek.llm.support.ragged import Ragged, map_chunks, ranges
from gridweek.llm.support.stripes import RangeSliceStore, Stripes
from gridweek.llm.support.vectors import iter_quantized_tiles, is_finite
from gridweek.storage.workspace import stage

_HITS_SCHEMA = "query_id long, score string, vec_id long"
_SEGMENT_SUMMARY_SCHEMA = (
    "segment long, first_id long, highest array<double>, lowest array<double>"
)
_SENTINEL_SCORE = -np.iinfo(np.int64).max
# Maximum number of elements in a task's matrix: a segment, a query batch, or their bounds.
_MATRIX_VALUES = 1 << 22
_MAX_TILE_ROWS = 8192
_SEGMENTS_PER_TASK = 1024
_ROUND_GROWTH_FACTOR = 8
# Key of the summary slice that lists the first id of every segment.
_DIRECTORY_KEY = -1


def quantize_embedding(embedding: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, kept as a double so that any magnitude stays exact."""

    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflows = (F.abs(scaled) == math.inf) & (F.abs(x) < math.inf)
        rounded = when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double"))
        return rounded.when(
            overflows, raise_error("A finite component overflows at this scale")
        ).otherwise(scaled)

    return transform(embedding, quantize)


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_rows: int = 32,
    segment_rows: int | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer-valued ``vector``. Self-matches are excluded, and ties are broken
    by the smaller id. Each task loads one query batch and one segment at a time, so neither side is broadcast.

    Null vectors and vectors with null or non-finite components are dropped, and shorter vectors are treated as
    zero-padded. Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored,
    and empty input returns no rows. Scores are exact for components of any magnitude; an overflow error is raised
    only if a returned score does not fit in a long.
    """
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    with StagingArea(spark, "search") as staging:
        avg_dim = vectors.agg(avg(size("vector"))).first()[0]
        default_rows = min(math.ceil(_MATRIX_VALUES / (avg_dim or 1)), _MAX_TILE_ROWS)
        segments = RangeSliceStore.write(
            vectors, ["vec_id"], segment_rows or default_rows, staging
        )
        batches = RangeSliceStore.write(
            queries, ["vec_id"], batch_rows or default_rows, staging
        )
        stripes = Stripes.over(batches, segments.count, _SEGMENTS_PER_TASK, spark)
        searcher = SegmentSearch(segments.shelf.read, k, block_rows)

        stats_df = map_chunks(
            spark.range(segments.count),
            lambda chunk: searcher.summaries(chunk["id"]),
            _SEGMENT_SUMMARY_SCHEMA,
        )
        stats_df = staging.stage(stats_df).withColumn(
            "slice", col("segment") % stripes.count
        )
        directory_df = stats_df.select(
            "segment", "first_id", lit(_DIRECTORY_KEY).alias("slice")
        )
        summary_store = staging.shelve(
            stats_df.unionByName(directory_df, True).hint("rebalance", "slice")
        )

        def search_stripe(
            batch: pa.Table, stripe: int, _segments: range
        ) -> list[tuple]:
            return searcher.best_hits(
                batch, summary_store.read(stripe), summary_store.read(_DIRECTORY_KEY)
            )

        hits_df = merge_heaps(
            stripes.scan(search_stripe, _HITS_SCHEMA, spark), ["query_id"], k
        )
        return stage(
            hits_df.select("query_id", "rank", "vec_id", score_to_long("score")), "hits"
        )


@dataclass(frozen=True)
class SegmentSearch:
    """Executor-side search over stored segments, which ``read`` loads by segment id."""

    read: Callable[[int], pa.Table]
    k: int
    block_rows: int

    def summaries(self, segment_ids: pa.Array) -> list:
        """Return each non-empty segment's id, first vector id, and per-dimension max and min (including 0)."""
        columns = [], [], [], []
        for segment_id, rows in (
            (segment_id, self.read(segment_id))
            for segment_id in segment_ids.to_pylist()
        ):
            if rows.num_rows:
                vectors = Ragged.of(rows["vector"])
                maxima, minima = np.zeros((2, vectors.lengths.max()))
                np.maximum.at(
                    maxima, ranges(0, vectors.lengths), vectors.values.astype(float)
                )
                np.minimum.at(
                    minima, ranges(0, vectors.lengths), vectors.values.astype(float)
                )
                for column, value in zip(
                    columns,
                    (segment_id, rows["vec_id"].to_numpy().min(), maxima, minima),
                ):
                    column.append(value)
        return list(columns)

    def best_hits(
        self, queries: pa.Table, summaries: pa.Table, directory: pa.Table
    ) -> list[tuple]:
        """Return each query's candidates for the global top k from the segments listed in ``summaries``."""
        ids = queries["vec_id"].to_numpy()
        directory = directory.sort_by("first_id")
        if not summaries.num_rows:
            return []
        tiles = list(iter_quantized_tiles(Ragged.of(queries["vector"]), 1, len(ids)))
        seed_segments = directory["segment"].to_numpy()[
            np.searchsorted(directory["first_id"][1:], ids, side="right")
        ]
        seed_heaps = ScoreHeaps.unbounded(self.k, len(ids))
        for segment_id in np.unique(seed_segments).tolist():
            self._search(
                segment_id, ids, tiles, seed_segments == segment_id, seed_heaps
            )

        heaps = seed_heaps.emptied()
        bounds = _compute_segment_bounds(tiles, summaries, len(ids))
        for idx in np.argsort(-bounds.max(axis=1)).tolist():
            if (active := bounds[idx] >= heaps.lowest).any():
                self._search(
                    summaries["segment"][idx].as_py(), ids, tiles, active, heaps
                )
        return [
            (ids[query], str(score), vec_id) for query, score, vec_id in heaps.entries()
        ]

    def _search(
        self,
        segment_id: int,
        query_ids: np.ndarray,
        tiles: list,
        active: np.ndarray,
        heaps: ScoreHeaps,
    ) -> None:
        """Search one segment for the active queries and add the hits to ``heaps``.

        Vectors too large for ``int64`` are rare, so they are scored with Python integers and no block pruning.
        """
        segment = self.read(segment_id).sort_by("vec_id")
        for rows, vectors in iter_quantized_tiles(
            Ragged.of(segment["vector"]), 1, len(segment)
        ):
            ids = segment["vec_id"].to_numpy()[rows]
            for query_idx, queries in (
                (idx[active[idx]], tile[active[idx]])
                for idx, tile in tiles
                if active[idx].any()
            ):
                left, right = (
                    side[:, : min(queries.shape[1], vectors.shape[1])]
                    for side in (queries, vectors)
                )
                if object in (left.dtype, right.dtype):
                    heaps.offer(
                        query_idx,
                        left @ right.T,
                        ids,
                        query_ids[query_idx, None] != ids,
                    )
                    continue
                index = BlockIndex.build(ids, right, self.block_rows)
                floors = (
                    heaps.lowest[query_idx]
                    .clip(_SENTINEL_SCORE, -_SENTINEL_SCORE)
                    .astype(np.int64)
                )
                hit_ids, scores, _ = index.search(
                    query_ids[query_idx], left, self.k, floors
                )
                hits = np.nonzero(scores != _SENTINEL_SCORE)
                for entry in zip(
                    query_idx[hits[0]].tolist(),
                    scores[hits].tolist(),
                    hit_ids[hits].tolist(),
                ):
                    heaps.push(*entry)


@dataclass(frozen=True)
class BlockIndex:
    """Block-max index of one segment, with each block's ids, forward index, non-padding mask and term maxima."""

    ids: np.ndarray
    forward: np.ndarray
    is_real: np.ndarray
    term_maxima: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> Self:
        slots = np.arange(math.ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        rows = np.minimum(slots, len(ids) - 1)
        forward = vectors[rows]
        return cls(
            ids[rows],
            forward,
            slots < len(ids),
            np.hstack([forward.max(axis=1), -forward.min(axis=1)]),
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        floors: np.ndarray | int = _SENTINEL_SCORE,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top-k ids and scores at or above its floor, and the total query-block pairs scored."""
        max_abs_score = (
            np.abs(queries, dtype=float) @ np.abs(self.forward).max(axis=(0, 1))
        ).max()
        if max_abs_score >= 2.0**62:
            raise OverflowError(
                "Inner products may not fit 64 bits: quantize the vectors more coarsely"
            )
        # Doubles are much faster to multiply, and are exact as long as every partial sum stays below 2 ** 53.
        dtype = np.float64 if max_abs_score < 2.0**52 else np.int64
        forward, queries, term_maxima = (
            array.astype(dtype) for array in (self.forward, queries, self.term_maxima)
        )
        top_k = _TopKHits(len(queries), k, floors)
        n_scored = 0
        for batch in np.array_split(
            np.arange(len(queries)),
            math.ceil(len(queries) * len(forward) / _MATRIX_VALUES),
        ):
            terms = np.maximum(np.hstack([queries[batch], -queries[batch]]), 0)
            for block, active, bounds in _iter_blocks_by_bound(
                (terms @ term_maxima.T).astype(np.int64)
            ):
                # Keep blocks whose bound equals the k-th score, as they may contain a tie with a smaller id.
                active = batch[active][bounds >= top_k.needed[batch[active]]]
                if len(active):
                    scores = (queries[active] @ forward[block].T).astype(np.int64)
                    scores[
                        ~self.is_real[block]
                        | (self.ids[block] == query_ids[active, None])
                    ] = _SENTINEL_SCORE
                    top_k.offer(active, self.ids[block], scores)
                    n_scored += len(active)
        return top_k.ids, top_k.scores, n_scored


class _TopKHits:
    """Running top ``k`` hits per query. ``needed`` is the minimum score for a new hit to qualify."""

    def __init__(self, n_queries: int, k: int, floors: np.ndarray | int):
        self.ids = np.zeros((n_queries, k), np.int64)
        self.scores = np.full((n_queries, k), _SENTINEL_SCORE)
        self.needed = np.full(n_queries, floors)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top k of the given queries with their ``scores`` for a shared set of candidate ``ids``."""
        qualifies = scores >= self.needed[queries, None]
        has_candidate = qualifies.any(axis=1)
        queries = queries[has_candidate]
        scores = np.where(
            qualifies[has_candidate], scores[has_candidate], _SENTINEL_SCORE
        )
        ids = np.hstack([self.ids[queries], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[queries], scores])
        top_idx = (
            np.arange(len(queries))[:, None],
            np.lexsort((ids, -scores))[:, : self.ids.shape[1]],
        )
        self.ids[queries], self.scores[queries] = ids[top_idx], scores[top_idx]
        self.needed[queries] = np.maximum(
            self.needed[queries], self.scores[queries, -1]
        )


def _iter_blocks_by_bound(
    bounds: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(block, queries, bounds)`` in growing rounds, scheduling each query's highest-bound blocks first."""
    order, start = np.argsort(-bounds, axis=1), 0
    while start < bounds.shape[1]:
        end = start * _ROUND_GROWTH_FACTOR + 1
        is_scheduled = np.zeros(bounds.shape[::-1], bool)
        is_scheduled[order[:, start:end], np.arange(len(bounds))[:, None]] = True
        for block in np.flatnonzero(is_scheduled.any(axis=1)).tolist():
            queries = np.flatnonzero(is_scheduled[block])
            yield block, queries, bounds[queries, block]
        start = end


def _compute_segment_bounds(
    tiles: list, summaries: pa.Table, n_queries: int
) -> np.ndarray:
    """Compute an upper bound on the score for each segment and query, with a margin for rounding error."""
    bounds = np.empty((len(summaries), n_queries))
    extrema = Ragged.of(summaries["highest"]), Ragged.of(summaries["lowest"])
    for query_idx, queries in tiles:
        maxima = np.hstack(
            [np.abs(_to_padded_matrix(side, queries.shape[1])) for side in extrema]
        )
        with np.errstate(over="ignore"):
            bounds[:, query_idx] = (
                maxima
                @ np.maximum(np.hstack([queries, -queries]), 0).astype(float).T
                * (1 + 1e-9)
            )
    return bounds


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_by_id(vectors, "vec_id").selectExpr(
        "cast(vec_id AS long)", "vector"
    )
    return deduplicated_df.where(is_finite("vector"))


def _to_padded_matrix(vectors: Ragged, width: int) -> np.ndarray:
    """Return the vectors as a dense matrix, truncated or zero-padded to ``width`` columns."""
    matrix = np.zeros((len(vectors), width))
    columns = ranges(0, vectors.lengths)
    matrix[vectors.owners[columns < width], columns[columns < width]] = vectors.values[
        columns < width
    ]
    return matrix
