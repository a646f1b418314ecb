"""File discovery in a download folder.

Downloads are either stored as raw files or archived in the ``energy_files`` and ``station_files``
tables, which avoids listing millions of small files in large deployments. Both layouts produce the
same rows.

Raw energy files belong to the series given by their ``item_id=<n>`` partition folder, defaulting to the
national grid. Their download order is given by ``download=<n>`` partition folders if present. Otherwise
they are sorted by file name, then by folder, and the last one is treated as the latest download.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, unix_seconds

from gridweek.functions.clock import from_epoch_seconds
from gridweek.sources.tables import table_exists, read_table, spread
from gridweek.sources.text_files import (
    RawTextFiles,
    InlineTextFiles,
    TextFiles,
    extract_partition_value,
)
from gridweek.storage.paths import Location

# Default series and weather station IDs, used when a folder does not specify them.
NATIONAL_GRID_ID = 0
NATIONAL_STATION_ID = 260

# Station file names contain the station ID and decade, e.g. uurgeg_260_2021-2030.txt.
STATION_FILE_PATTERN = "uurgeg_*.txt"
_STATION_ID_REGEX = r"^uurgeg_(\d+)"


def matches(file_name: Column, pattern: str) -> Column:
    """Check whether the full file name matches a glob pattern. Only the ``*`` wildcard is supported."""
    return file_name.like(
        pattern.replace("%", r"\%").replace("_", r"\_").replace("*", "%")
    )


def energy_files(
    spark: SparkSession, folder: str, patterns: Collection[str] = ("*",)
) -> TextFiles:
    """Return the energy files whose names match any of the patterns, with ``item_id`` and ``landed_at``."""
    if table_exists(spark, folder, "energy_files"):
        predicate = lit(False)
        for pattern in patterns:
            predicate |= matches(col("file_name"), pattern)
        return InlineTextFiles(
            spread(read_table(spark, folder, "energy_files").where(predicate))
        )
    files = _list_raw_files(
        spark,
        folder,
        patterns,
        item_id=coalesce(extract_partition_value("item_id"), lit(NATIONAL_GRID_ID)),
    )
    if files.listing.isEmpty():
        raise FileNotFoundError(
            f"{folder} holds neither the table energy_files nor files named {list(patterns)}"
        )
    return files


def station_files(spark: SparkSession, folder: str) -> TextFiles:
    """Return the weather station files, with ``station_id`` and ``landed_at``."""
    if table_exists(spark, folder, "station_files"):
        return InlineTextFiles(spread(read_table(spark, folder, "station_files")))
    id_from_name = regexp_extract("file_name", _STATION_ID_REGEX, 1).try_cast("bigint")
    return _list_raw_files(
        spark,
        folder,
        [STATION_FILE_PATTERN],
        station_id=coalesce(extract_partition_value("station_id"), id_from_name),
    )


def read_series_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``item_id`` to ``station_id`` mapping for every series that has a weather station."""
    if table_exists(spark, folder, "grid_points"):
        return (
            read_table(spark, folder, "grid_points")
            .select("item_id", "station_id")
            .dropna()
        )
    return spark.sql(
        f"SELECT {NATIONAL_GRID_ID}L AS item_id, {NATIONAL_STATION_ID}L AS station_id"
    )


def _list_raw_files(
    spark: SparkSession, folder: str, patterns: Collection[str], **id_columns: Column
) -> RawTextFiles:
    files = RawTextFiles.find(
        Location(spark, folder).require_folder("download"), patterns
    )
    landed_at = from_epoch_seconds(unix_seconds("modified_at"))
    return files.described(
        lambda listing: listing.withColumns({**id_columns, "landed_at": landed_at})
    )
