"""Jobs that merge a folder of downloaded exports or load them incrementally into a history table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from gridweek.functions.codes import ALL_SOURCES, PRODUCTION_SOURCES
from gridweek.operators.align import full_outer_join_sources
from gridweek.sources import energy_csv
from gridweek.storage.merged_table import MergeOnReadTable, period_bucket_expr
from gridweek.storage.reports import Reports
from gridweek.storage.workspace import concurrently

_SOURCE_HOUR_KEYS = ("item_id", "source_name", "time")
_VALUE_COLUMNS = ("volume", "emissionfactor")


def merge_exports(
    spark: SparkSession, folder: str, kind: str, reports: Reports
) -> DataFrame:
    """Read a folder's history or forecast exports and join the sources into wide format, without deduplicating."""
    sources = ALL_SOURCES if kind == energy_csv.HISTORY else PRODUCTION_SOURCES
    files = energy_csv.find_files(spark, folder, [kind], sources)
    lines, _ = concurrently(
        spark,
        lambda: energy_csv.read_valid_lines(files, reports),
        lambda: reports.write(
            missing_sources=energy_csv.missing_sources(files, sources)
        ),
    )
    return full_outer_join_sources(lines, sources)


def deduplicate_lines(lines: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per series, source and hour, taking the maximum of each value column within the latest file."""
    latest_values = {
        name: F.max(struct("file_id", name))[name] for name in _VALUE_COLUMNS
    }
    columns = {**latest_values, "file_id": F.max("file_id"), **aggregates}
    return lines.groupBy(*_SOURCE_HOUR_KEYS).agg(
        *(column.alias(name) for name, column in columns.items())
    )


class HistoryTable:
    """The latest values for every downloaded hour, partitioned by year (matching the exports) and series bucket."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 8):
        self._table = MergeOnReadTable(
            spark,
            folder,
            period_bucket_expr("year(time)", buckets),
            _deduplicate_with_load_ids,
        )

    def merge_load(self, files: DataFrame, load_id: int, reports: Reports) -> None:
        """Upsert a numbered load of history files. The operation is idempotent and does not reread earlier files."""
        lines = energy_csv.read_valid_lines(files, reports).select(
            *_SOURCE_HOUR_KEYS, *_VALUE_COLUMNS, "file_id"
        )
        self._table.merge(
            lines.withColumns(
                {"first_load": lit(load_id), "winning_load": lit(load_id)}
            )
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("first_load", "winning_load")

    def outcome_of(self, load_id: int) -> DataFrame:
        """Return all rows, labeled ``inserted``, ``updated`` or ``kept`` by the given load, which must be the latest."""
        outcome = (
            when(col("first_load") == load_id, "inserted")
            .when(col("winning_load") == load_id, "updated")
            .otherwise("kept")
        )
        return self._table.read().select(
            *_SOURCE_HOUR_KEYS, *_VALUE_COLUMNS, "file_id", outcome.alias("outcome")
        )


def _deduplicate_with_load_ids(lines: DataFrame) -> DataFrame:
    return deduplicate_lines(
        lines,
        first_load=F.min("first_load"),
        winning_load=max_by("winning_load", "file_id"),
    )
