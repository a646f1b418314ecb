"""Base class for the streaming jobs.

Corrections can arrive weeks late and must still be applied. No watermark allows for that, and without
one Spark's state store would grow unbounded. The streams are therefore stateless, and each micro-batch
is merged into a partitioned table instead. All merges are built from ``max`` and ``min``, so they are
order-independent and idempotent: replaying a batch after a restart cannot change the result.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridweek.sources.tables import read_table_stream
from gridweek.storage.derived_table import DerivedTable
from gridweek.storage.merged_table import (
    MergeOnReadTable,
    Transform,
    period_bucket_expr,
)
from gridweek.storage.paths import Location


class StreamJob(ABC):
    """Streams from the landing table ``source``, storing its tables and checkpoint in the job's folder."""

    source: str

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 1):
        """Increase ``buckets`` to partition the tables further by series, so that small batches scan less data."""
        self.spark = spark
        self.folder = Location(spark, folder)
        self.buckets = buckets

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter and project the stream to the rows and columns that the job needs."""
        return rows

    @abstractmethod
    def merge_batch(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch of selected rows into the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last merged batch."""

    def start(
        self,
        data_folder: str,
        files_per_batch: int | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. With a ``trigger_interval``, such as ``"10 minutes"``, keep polling for files."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.select(
                read_table_stream(self.spark, data_folder, self.source, files_per_batch)
            )
            .writeStream.foreachBatch(lambda batch_df, _: self.merge_batch(batch_df))
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, data_folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all files that arrived since the last run, then stop and return the result."""
        self.start(data_folder, files_per_batch).awaitTermination()
        return self.result()

    def by_day(self, date_expr: str) -> str:
        """Build a partition expression from a SQL date expression."""
        return period_bucket_expr(date_expr, self.buckets)

    def table(
        self, name: str, partition_by: str, combine: Transform
    ) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark, (self.folder / name).path, partition_by, combine
        )

    def result_table(
        self,
        partition_by: str,
        source: MergeOnReadTable,
        group_keys: Mapping[str, str],
        derive: Transform,
    ) -> DerivedTable:
        return DerivedTable(
            self.spark,
            (self.folder / "result").path,
            partition_by,
            source,
            group_keys,
            derive,
        )
