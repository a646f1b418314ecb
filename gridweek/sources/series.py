"""Hourly series in wide format, with one row per hour. A later row fully replaces earlier rows for that hour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from gridweek.functions.clock import is_in_period
from gridweek.functions.covariates import with_covariates
from gridweek.operators.latest import get_latest_records
from gridweek.operators.sizing import repartition_for_aggregation
from gridweek.settings import MEASURES
from gridweek.sources.tables import read_table

_HOUR_KEY = ("item_id", "time")


def deduplicate_hours(raw_df: DataFrame) -> DataFrame:
    """Return the latest record (highest ``row_id``) for each series and ``time``."""
    return get_latest_records(
        raw_df.withColumnRenamed("hour_start", "time"), _HOUR_KEY, ["row_id"]
    ).drop("row_id")


def measured_hours(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read the latest measurements for every series, with covariates, optionally filtered to ``[start, end)``."""
    raw_df = read_table(spark, folder, "series_hours").where(
        is_in_period("hour_start", start, end)
    )
    return with_covariates(deduplicate_hours(raw_df))


def announced_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest production and temperature forecasts for every series, with covariates."""
    return with_covariates(
        deduplicate_hours(read_table(spark, folder, "covariate_hours"))
    )


def deduplicate_hours_with_audit(raw_df: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_hours``, keeping the latest ``row_id`` and adding ``n_rows`` and ``conflicting``."""
    conflict_expr = " OR ".join(
        f"(count({measure}) > 0 AND (count({measure}) < count(*) OR min({measure}) < max({measure})))"
        for measure in MEASURES
    )
    hourly_df = repartition_for_aggregation(
        raw_df.withColumnRenamed("hour_start", "time"), _HOUR_KEY, weight=4
    )
    return get_latest_records(
        hourly_df,
        _HOUR_KEY,
        ["row_id"],
        n_rows=count("*"),
        conflicting=expr(conflict_expr),
    )


def get_superseded_rows(raw_df: DataFrame, audited_df: DataFrame) -> DataFrame:
    """Return the rows superseded by a later row, for hours with conflicting values."""
    latest_df = audited_df.where("conflicting").select(
        "item_id",
        col("time").alias("hour_start"),
        col("row_id").alias("winning_row_id"),
    )
    return (
        raw_df.join(latest_df, ["item_id", "hour_start"])
        .where(col("row_id") != col("winning_row_id"))
        .withColumn("reason", lit("restated by a later row"))
    )
