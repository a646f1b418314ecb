"""Reader for the log of coded readings, with filters that mirror the energy feed's request parameters."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridweek.functions import codes
from gridweek.functions.clock import is_in_period
from gridweek.sources.tables import nan_as_null, read_table
from gridweek.storage.reading_archive import READING_DAY, ReadingArchive

# Deduplication order: among rows for the same reading, the one that sorts last by these columns is kept.
DELIVERY_ORDER = ("landed_at", "reading_id")


def read_reading_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the reading log from a data folder or a ``ReadingArchive`` folder."""
    archive = ReadingArchive(spark, folder)
    return (
        nan_as_null(archive.read())
        if archive.exists()
        else read_table(spark, folder, "grid_readings")
    )


def select(
    log_df: DataFrame,
    sources: Iterable[str] | None = codes.ALL_SOURCES,
    classification: int | None = codes.MEASURED,
    start: date | None = None,
    end: date | None = None,
    granularity: int = codes.HOURLY,
) -> DataFrame:
    """Filter to readings with the providing activity code and UTC intervals, and add ``source_name`` and ``time``.

    The period runs from midnight on ``start`` (inclusive) to midnight on ``end`` (exclusive). Passing None
    disables a filter. All predicates are simple comparisons, so they are pushed down to the Parquet scan. In
    an archive partitioned by day, the period also prunes partitions, so files for other days are not opened.
    """
    predicate = (
        (col("granularity") == granularity)
        & (col("granularitytimezone") == codes.UTC_TIMEZONE_CODE)
        & (col("activity") == codes.PROVIDING_ACTIVITY_CODE)
        & is_in_period("validfrom", start, end)
    )
    if sources is not None:
        predicate &= col("type_code").isin(codes.get_type_codes(sources))
    if classification is not None:
        predicate &= col("classification") == classification
    if READING_DAY in log_df.columns:
        predicate &= is_in_period(READING_DAY, start, end)
    return log_df.where(predicate).withColumns(
        {"source_name": codes.source_name("type_code"), "time": col("validfrom")}
    )
