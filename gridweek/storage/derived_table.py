"""A materialized view over a merge-on-read table, refreshed incrementally at a cost proportional to each change."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from gridweek.functions.columns import to_aliased_columns
from gridweek.operators.latest import get_latest_records
from gridweek.storage.merged_table import ChangeSet, MergeOnReadTable, Transform


class DerivedTable:
    """A materialized view with at most one row per group of source rows.

    Groups affected by a change are recomputed rather than adjusted by a delta. A correction therefore replaces
    the row's previous contribution, and a group that no longer produces a row gets a tombstone.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: str,
        source: MergeOnReadTable,
        key_exprs: Mapping[str, str],
        transform: Transform,
    ):
        """``key_exprs`` maps each key column to a SQL expression over the source. ``transform`` receives whole groups."""
        self._table = MergeOnReadTable(
            spark,
            folder,
            partition_by,
            lambda df: get_latest_records(df, list(key_exprs), ["change_no"]),
        )
        self._source = source
        self._groups = key_exprs
        self._derive = transform

    def read(self) -> DataFrame:
        return self._table.read().where("present").drop("present", "change_no")

    def follow(self, change_set: ChangeSet) -> None:
        """Recompute and upsert the groups affected by ``change_set``. The first call builds the full table."""
        if self._table.exists():
            changed_keys_df = change_set.rows.select(
                *to_aliased_columns(**self._groups)
            ).distinct()
            key_structs_df = changed_keys_df.select(struct("*").alias("touched"))
            join_condition = struct(*to_aliased_columns(**self._groups)) == col(
                "touched"
            )
            source_df = self._source.read(
                change_set.partitions,
                lambda df: df.join(key_structs_df, join_condition, "left_semi"),
            )
            updates_df = changed_keys_df.join(
                self._present(source_df), list(self._groups), "left"
            )
        else:
            updates_df = self._present(self._source.read())
        self._table.merge(
            updates_df.withColumn("change_no", lit(change_set.number)), combined=True
        )

    def _present(self, source_df: DataFrame) -> DataFrame:
        return self._derive(source_df).withColumn("present", lit(True))
