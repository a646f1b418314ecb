"""Mine hard negatives for contrastive training: rows with a different label that score close to a positive.

Anchors and candidates are written to storage once, in slices. Each task scores one block of anchors against a
stripe of candidate slices, tile by tile with Strassen multiplication, and keeps only top-k heaps. The first pass
finds each anchor's positives, whose scores define the ranges that the second pass searches for negatives. Vectors
are never broadcast or shuffled per comparison; only the heaps are shuffled, for the merge.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, size, struct, xxhash64

from gridweek.llm.score_heaps import ScoreHeaps, score_to_long, merge_heaps
from gridweek.llm.strassen import inner_products
from gridweek.llm.support.frames import StagingArea, deduplicate_by_id
from gridweek.llm.support.ragged import Ragged, lengths_to_offsets
from gridweek.llm.support.stripes import RangeSliceStore, Stripes
from gridweek.llm.support.vectors import iter_quantized_tiles, is_finite
from gridweek.storage.workspace import stage

_POSITIVES_SCHEMA = "anchor_id long, score string, vec_id long"
_NEGATIVES_SCHEMA = (
    "anchor_id long, positive_id long, positive_score string, score string, vec_id long"
)

_Kernel = Callable[[pa.Table, Iterable[pa.Table]], list[tuple]]


@dataclass(frozen=True)
class HardNegativeMiner:
    """Mines hard negatives by the inner product of the quantized vectors ``floor(scale * x)``.

    Rows are ranked by descending score, with ties broken by ascending id. An anchor's positives are the top
    ``n_positives`` other rows with its label. A positive's negatives are the top ``n_negatives`` rows with a
    different label that score between ``lowest_share`` and ``highest_share`` times its score, inclusive.
    Higher-scoring rows are excluded because they are often mislabeled positives.

    The remaining settings only control partitioning: a tile has up to ``tile_rows`` rows per side, a slice holds
    about ``slice_values`` vector components, and a task reads at most ``slices_per_task`` slices, one at a time.
    """

    n_positives: int = 5
    n_negatives: int = 5
    lowest_share: Fraction = Fraction(80, 100)
    highest_share: Fraction = Fraction(1)
    scale: int = 256
    tile_rows: int = 512
    slice_values: int = 1 << 19
    slices_per_task: int = 512

    def __post_init__(self):
        if (
            min(self.n_positives, self.n_negatives, self.scale) < 1
            or self.lowest_share > self.highest_share
        ):
            raise ValueError(f"These settings can find no negative: {self}")

    def mine(self, vectors: DataFrame, is_anchor: Column) -> DataFrame:
        """Return (anchor, positive, negative) triplets for the rows that match ``is_anchor``.

        ``vectors`` must have ``vec_id``, ``label`` and ``embedding`` columns. The output has ``anchor_id``,
        ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. An anchor
        without positives, or a positive with no candidates in its score range, produces no rows.

        Rows with a null label, a null vector, or a null or non-finite component are excluded. Short or empty
        vectors are zero-padded. Rows with a null id are dropped and the rest are deduplicated by id. Other
        columns are ignored, and empty input produces no rows. Scores are exact for components of any magnitude;
        an error is raised only if a returned score overflows a long.
        """
        valid_df = deduplicate_by_id(vectors, "vec_id").where(
            col("label").isNotNull() & is_finite("embedding")
        )
        columns = col("vec_id").cast("long"), col("label").cast("string"), "embedding"
        with StagingArea(vectors.sparkSession, "hard-negatives") as scratch:
            scan = self._scanner(valid_df.select(*columns), scratch)
            anchors = scratch.stage(valid_df.where(is_anchor).select(*columns))
            positives = merge_heaps(
                scan(anchors, self._positive_heaps, _POSITIVES_SCHEMA),
                ["anchor_id"],
                self.n_positives,
            )
            positives_by_anchor = positives.groupBy(col("anchor_id").alias("id")).agg(
                collect_list(struct("vec_id", "score")).alias("positives")
            )
            anchors = scratch.stage(
                anchors.join(
                    positives_by_anchor.withColumnRenamed("id", "vec_id"), "vec_id"
                )
            )
            pair_keys = ["anchor_id", "positive_id"]
            negatives = merge_heaps(
                scan(anchors, self._window_heaps, _NEGATIVES_SCHEMA),
                pair_keys,
                self.n_negatives,
            )
            score_cols = score_to_long("positive_score"), score_to_long("score").alias(
                "negative_score"
            )
            return stage(
                negatives.select(
                    *pair_keys, "rank", col("vec_id").alias("negative_id"), *score_cols
                ),
                "negatives",
            )

    def _scanner(
        self, candidates: DataFrame, scratch: StagingArea
    ) -> Callable[[DataFrame, _Kernel, str], DataFrame]:
        """Write the candidates to slices and return a function that scans them.

        Slices are hash-partitioned by id, so frequent labels or vectors do not cause skew.
        """
        spark = candidates.sparkSession
        n_slices = math.ceil(
            (candidates.agg(F.sum(size("embedding") + 1)).first()[0] or 1)
            / self.slice_values
        )
        partitioned_df = candidates.withColumn(
            "slice", pmod(xxhash64("vec_id"), lit(n_slices))
        )
        slices = scratch.shelve(partitioned_df.hint("rebalance", "slice"))

        def scan(anchors: DataFrame, kernel: _Kernel, schema: str) -> DataFrame:
            # Cluster anchors by label so that each block searches few candidates for its positives.
            blocks = RangeSliceStore.write(
                anchors, ["label", "vec_id"], self.tile_rows, scratch
            )
            stripes = Stripes.over(blocks, n_slices, self.slices_per_task, spark)
            return stripes.scan(
                lambda block, _, slice_ids: kernel(block, map(slices.read, slice_ids)),
                schema,
                spark,
            )

        return scan

    def _positive_heaps(
        self, anchors: pa.Table, slices: Iterable[pa.Table]
    ) -> list[tuple]:
        heaps = ScoreHeaps.unbounded(self.n_positives, len(anchors))
        anchor_ids = anchors["vec_id"].to_numpy()
        filtered_slices = (
            rows.filter(pc.is_in(rows["label"], anchors["label"])) for rows in slices
        )
        for anchor_idx, candidate_ids, scores, same_label in self._scored_tiles(
            anchors, filtered_slices
        ):
            heaps.offer(
                anchor_idx,
                scores,
                candidate_ids,
                same_label & (anchor_ids[anchor_idx, None] != candidate_ids),
            )
        return [
            (anchor_ids[heap_idx], str(score), vec_id)
            for heap_idx, score, vec_id in heaps.entries()
        ]

    def _window_heaps(
        self, anchors: pa.Table, slices: Iterable[pa.Table]
    ) -> list[tuple]:
        rows = anchors.select(["vec_id", "positives"]).to_pylist()
        pairs = [
            (row["vec_id"], positive["vec_id"], positive["score"])
            for row in rows
            for positive in row["positives"]
        ]
        heaps = ScoreHeaps(
            self.n_negatives, [self._window(int(score)) for *_, score in pairs]
        )
        heap_offsets = lengths_to_offsets([len(row["positives"]) for row in rows])
        for anchor_idx, candidate_ids, scores, same_label in self._scored_tiles(
            anchors, slices
        ):
            for positive_idx in range(self.n_positives):
                has_positive = (
                    heap_offsets[anchor_idx] + positive_idx
                    < heap_offsets[anchor_idx + 1]
                )
                heaps.offer(
                    heap_offsets[anchor_idx] + positive_idx * has_positive,
                    scores,
                    candidate_ids,
                    ~same_label & has_positive[:, None],
                )
        return [
            (*pairs[heap_idx], str(score), vec_id)
            for heap_idx, score, vec_id in heaps.entries()
        ]

    def _window(self, positive_score: int) -> tuple[int, int]:
        return math.ceil(self.lowest_share * positive_score), math.floor(
            self.highest_share * positive_score
        )

    def _scored_tiles(
        self, anchors: pa.Table, slices: Iterable[pa.Table]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the anchor indices, candidate ids, score matrix and same-label mask of each tile."""
        labels = anchors["label"].unique()

        def iter_tiles(rows: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
            label_codes = pc.index_in(rows["label"], labels).fill_null(-1).to_numpy()
            for row_idx, matrix in iter_quantized_tiles(
                Ragged.of(rows["embedding"]), self.scale, self.tile_rows
            ):
                yield row_idx, label_codes[row_idx], matrix

        anchor_tiles = list(iter_tiles(anchors))
        for candidates in (rows.sort_by("vec_id") for rows in slices if rows.num_rows):
            candidate_ids = candidates["vec_id"].to_numpy()
            for row_idx, label_codes, matrix in iter_tiles(candidates):
                for anchor_idx, anchor_codes, anchor_matrix in anchor_tiles:
                    yield anchor_idx, candidate_ids[row_idx], inner_products(
                        anchor_matrix, matrix
                    ), anchor_codes[:, None] == label_codes
