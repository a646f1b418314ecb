"""Restore the original downloaded files from the archive tables, for audits and external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit, octet_length

from gridweek.sources import energy_csv
from gridweek.sources.tables import table_exists, read_table, spread
from gridweek.sources.text_files import RawTextFiles, extract_partition_value
from gridweek.storage.paths import Location
from gridweek.storage.plain_files import write_files
from gridweek.storage.reports import Reports

_OWNER_COLUMNS = {"energy_files": "item_id", "station_files": "station_id"}
# Reject names that allow path traversal, are hidden from Spark's file listing, or contain invalid characters.
_SAFE_FILENAME_PATTERN = r"^(?![._])[^/\\:\x00-\x1f]+(?<!\._COPYING_)\z"
_MAX_NAME_BYTES = 255


def restore_downloads(
    spark: SparkSession, data_folder: str, folder: str, reports: Reports
) -> int:
    """Write archived files to a new folder as ``<table>/<owner>=<id>/download=<file_id>/<name>`` and return the count.

    The result is a training folder that yields the same history as the tables. Files with null content are written
    as empty files. Files with unsafe names are skipped and reported in ``unrestored_files``.
    """
    target = Location(spark, folder).create_folder()
    for table in _OWNER_COLUMNS:
        (target / table).create_folder()
    energy_df, stations_df = (
        read_table(spark, data_folder, table).select(
            lit(table).alias("table"),
            "file_id",
            "file_name",
            format_string(
                f"{table}/{owner_column}=%s/download=%s/%s",
                owner_column,
                "file_id",
                "file_name",
            ).alias("name"),
            coalesce("file_text", lit("")).alias("content"),
        )
        for table, owner_column in _OWNER_COLUMNS.items()
    )
    files_df = energy_df.union(stations_df)
    has_safe_name = col("file_name").rlike(_SAFE_FILENAME_PATTERN) & (
        octet_length("file_name") <= _MAX_NAME_BYTES
    )
    rejected_df = files_df.where(~has_safe_name).selectExpr(
        "table", "file_id", "file_name", "'not a plain name' AS reason"
    )
    reports.write(unrestored_files=rejected_df)
    if table_exists(spark, data_folder, "grid_points"):
        read_table(spark, data_folder, "grid_points").write.parquet(
            (target / "grid_points.parquet").path
        )
    return write_files(spread(files_df.where(has_safe_name)), target)


def read_restored_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog of energy files in a restored folder, with their original archive IDs and file sizes."""
    id_columns = {
        "file_id": extract_partition_value("download"),
        "item_id": extract_partition_value("item_id"),
    }
    files = RawTextFiles.find(Location(spark, folder) / "energy_files", ["*"])
    files = files.described(lambda listing_df: listing_df.withColumns(id_columns))
    return files.listing.select("file_id", "file_name", "n_bytes").join(
        energy_csv.build_file_catalog(files), "file_id"
    )
