"""Shards clustered in Hilbert-curve order, so that a filter on any clustering column can skip most files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, struct

from gridweek.llm.support.frames import (
    StagingArea,
    broadcast_if_small,
    deduplicate_by_id,
)
from gridweek.llm.support.ordering import compute_balanced_ranges, lookup_range
from gridweek.storage.paths import Location
from gridweek.storage.versions import (
    Version,
    begin_version,
    commit_version,
    get_current_version,
)
from gridweek.storage.workspace import concurrently

_LAYOUT_COLUMNS = ("shard", "slot", "curve_index")


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``coords``, using Skilling's (2004) transform."""
    axes = coords.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The axes now hold the interleaved Gray code of the index; decode it with a running XOR.
    index = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> bit)) & 1)
    return index


@dataclass(frozen=True)
class HilbertShards:
    """A corpus stored as Parquet files partitioned by shard, with a table of per-file min/max statistics."""

    version: Version

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        dimensions: Sequence[str],
        n_shards: int,
        bits: int = 8,
        weight: Column | None = None,
    ) -> Self:
        """Sort the documents by Hilbert index over ``dimensions`` and write them as ``n_shards`` contiguous ranges.

        Each dimension is quantized by exact rank into ``2 ** bits`` buckets, which handles both strings and skewed
        numbers; nulls sort first. Ties on the index are broken by id, so even a hot cell is split evenly.
        Shard sizes differ by at most one row, or are balanced by a positive integer ``weight`` such as document size.

        Rows with a null id are dropped and the rest are deduplicated by id. Columns named ``shard``, ``slot`` or
        ``curve_index`` are overwritten; all others, including null and long texts, are stored unchanged. Empty
        input commits no files. The text is shuffled once, and the version is committed only after all writes finish.
        """
        if not 0 < bits * len(dimensions) < 64:
            raise ValueError("The curve index needs 1 to 63 bits over all dimensions")
        spark = docs.sparkSession
        docs = deduplicate_by_id(docs).drop(*_LAYOUT_COLUMNS)
        with StagingArea(spark, "hilbert") as scratch:
            bucket_cols = concurrently(
                spark,
                *(
                    partial(_bucketize_dimension, docs, name, bits, scratch)
                    for name in dimensions
                ),
            )
            hilbert_udf = arrow_udf(
                lambda *axes: pa.array(hilbert_index(np.stack(axes), bits)), "long"
            )
            indexed_df = docs.withColumn("curve_index", hilbert_udf(*bucket_cols))
            keys = indexed_df.select(
                "curve_index",
                "doc_id",
                (lit(1) if weight is None else weight).alias("weight"),
            )
            shard = lookup_range(
                compute_balanced_ranges(
                    keys, ["curve_index", "doc_id"], n_shards, scratch
                ),
                "curve_index",
                "doc_id",
            )

        sharded_df = indexed_df.repartitionByRange("curve_index", "doc_id").withColumn(
            "shard", shard
        )
        manifest = {
            "dimensions": list(dimensions),
            "tables": {"rows": sharded_df.schema.toDDL()},
        }
        shards = cls(Version(begin_version(Location(spark, path)), manifest))
        sorted_df = sharded_df.sortWithinPartitions("shard", "curve_index", "doc_id")
        sorted_df.write.partitionBy("shard").parquet(
            (shards.version.folder / "rows").path, compression="zstd"
        )
        shards.version.write_table("files", shards._describe_files())
        commit_version(shards.version.folder, manifest)
        return shards

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        version = get_current_version(Location(spark, path))
        if version is None:
            raise FileNotFoundError(f"No shards were committed in {path}")
        return cls(version)

    def files(self, filters: Mapping[str, tuple] | None = None) -> DataFrame:
        """Return each file's ``low`` and ``high`` statistics, pruning files that cannot match ``filters``."""
        overlaps = [
            (col("high")[name] >= low) & (col("low")[name] <= high)
            for name, (low, high) in (filters or {}).items()
        ]
        return self.version.read_table("files").where(reduce(and_, overlaps, lit(True)))

    def read(self, filters: Mapping[str, tuple] | None = None) -> DataFrame:
        """Read the documents with their ``curve_index``, ``shard`` and ``slot`` (gapless 0-based position in the shard).

        ``filters`` maps dimensions to inclusive bounds. Shards that cannot match are pruned, and files in the
        remaining shards are skipped using Parquet statistics.
        """
        df = self.version.read_table("rows")
        files = self.files(filters)
        if filters:
            shard_ids = [
                row.shard for row in files.select("shard").distinct().collect()
            ]
            predicates = [
                col(name).between(low, high) for name, (low, high) in filters.items()
            ]
            df = df.where(reduce(and_, predicates, col("shard").isin(shard_ids)))
        file_offsets = broadcast_if_small(files.select("shard", "file", "first_slot"))
        return (
            _pack_rows_with_location(df)
            .join(file_offsets, ["shard", "file"])
            .selectExpr("row.*", "first_slot + row_index AS slot")
        )

    def _describe_files(self) -> DataFrame:
        def aggregate_dimensions(agg_func) -> Column:
            return struct(
                *(
                    agg_func(col("row")[name]).alias(name)
                    for name in self.version.manifest["dimensions"]
                )
            )

        by_file = _pack_rows_with_location(self.version.read_table("rows")).groupBy(
            "shard", "file"
        )
        file_stats = by_file.agg(
            count("*").alias("n_rows"),
            F.min(struct("row.curve_index", "row.doc_id")).alias("first_key"),
            aggregate_dimensions(F.min).alias("low"),
            aggregate_dimensions(F.max).alias("high"),
        )
        cumulative_rows = F.sum("n_rows").over(
            Window.partitionBy("shard").orderBy("first_key")
        )
        return file_stats.withColumn(
            "first_slot", cumulative_rows - col("n_rows")
        ).drop("first_key")


def _bucketize_dimension(
    docs: DataFrame, dimension: str, bits: int, scratch: StagingArea
) -> Column:
    counts = (
        docs.select(col(dimension).alias("value"))
        .groupBy("value")
        .agg(count("*").alias("weight"))
    )
    return lookup_range(
        compute_balanced_ranges(counts, ["value"], 1 << bits, scratch), dimension
    )


def _pack_rows_with_location(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    location_cols = metadata["file_name"].alias("file"), metadata["row_index"].alias(
        "row_index"
    )
    return df.select("shard", *location_cols, struct("*").alias("row"))
