"""Block nested-loop scan of queries against all rows: each task pairs one query block with one stripe of slices."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from gridweek.llm.support.frames import StagingArea
from gridweek.llm.support.ragged import ddl_to_arrow_schema
from gridweek.llm.support.shelf import SliceStore


@dataclass(frozen=True)
class RangeSliceStore:
    """A slice store that is range-partitioned into ``count`` slices."""

    shelf: SliceStore
    count: int

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        order: Sequence[str],
        rows_per_slice: int,
        staging: StagingArea,
    ) -> Self:
        """Write slices of about ``rows_per_slice`` rows. The ``order`` key must be unique to avoid skewed slices."""
        n_slices = rows.count() // rows_per_slice + 1
        partitioned = rows.repartitionByRange(n_slices, *order).withColumn(
            "slice", spark_partition_id() % n_slices
        )
        return cls(staging.shelve(partitioned), n_slices)


@dataclass(frozen=True)
class Stripes:
    """``n_slices`` slices assigned round-robin to ``count`` stripes. Each of the ``blocks`` scans every stripe."""

    blocks: RangeSliceStore
    n_slices: int
    count: int

    @classmethod
    def over(
        cls,
        blocks: RangeSliceStore,
        n_slices: int,
        slices_per_task: int,
        spark: SparkSession,
    ) -> Self:
        """Use the fewest stripes that keep tasks short and all cores busy, as each adds a partial result per query."""
        min_stripes = min(
            math.ceil(spark.sparkContext.defaultParallelism / blocks.count), n_slices
        )
        return cls(
            blocks, n_slices, max(math.ceil(n_slices / slices_per_task), min_stripes)
        )

    def scan(
        self,
        kernel: Callable[[pa.Table, int, range], list],
        schema_ddl: str,
        spark: SparkSession,
    ) -> DataFrame:
        """Return the rows of ``kernel(queries, stripe, slice_ids)`` for every pair of query block and stripe."""
        schema = ddl_to_arrow_schema(schema_ddl)
        n_tasks = self.blocks.count * self.count

        def run_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, stripe in (
                divmod(task, self.count)
                for batch in batches
                for task in batch["id"].to_pylist()
            ):
                queries = self.blocks.shelf.read(block)
                if queries.num_rows and (
                    rows := kernel(
                        queries, stripe, range(stripe, self.n_slices, self.count)
                    )
                ):
                    yield pa.record_batch(list(zip(*rows)), schema=schema)

        return spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
            run_tasks, schema_ddl
        )
