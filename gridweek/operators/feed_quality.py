"""Data quality checks on the inputs: completeness, and consistency between sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lead,
    struct,
    to_date,
    when,
    xxhash64,
)

from gridweek.functions import codes
from gridweek.functions.clock import add_hours, hours_between
from gridweek.functions.columns import to_aliased_columns
from gridweek.operators import reading_log
from gridweek.settings import HORIZON_DAYS
from gridweek.sources import readings

# 2**14 registers keep the standard error of a distinct count under 1%, in 8 KB per group.
_HLL_PRECISION = 14


def gaps(log: DataFrame) -> DataFrame:
    """Find each run of consecutive hours in which a measured source has no row or a null volume.

    Gaps are derived from the interval between one non-null volume and the next, so rows for missing
    hours are never generated, however long the outage.
    """
    time_window = Window.partitionBy("item_id", "type_code").orderBy("time")
    hours = reading_log.current(readings.select(log), ["volume"]).withColumns(
        {
            "stretch": count("volume").over(
                time_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "missing_from": when(isnull("volume"), col("time")).otherwise(
                add_hours("time", 1)
            ),
            "missing_to": coalesce(
                add_hours(lead("time").over(time_window), -1), "time"
            ),
        }
    )
    start = F.min("missing_from")
    end = F.max("missing_to")
    n_hours = hours_between(start, end).cast("bigint") + 1
    return (
        hours.where("missing_from <= missing_to")
        .groupBy("item_id", "type_code", "stretch")
        .agg(
            codes.source_name("type_code").alias("source_name"),
            start.alias("gap_start"),
            end.alias("gap_end"),
            n_hours.alias("n_hours"),
            (n_hours - count_if(isnull("volume"))).alias("n_absent"),
        )
        .drop("type_code", "stretch")
    )


def daily_coverage(log: DataFrame) -> DataFrame:
    """Count rows and approximate distinct series and readings per day, type code and classification."""
    distinct_keys = {
        "approx_series": col("item_id"),
        "approx_readings": xxhash64("item_id", "time"),
    }
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(key, _HLL_PRECISION)).alias(name)
        for name, key in distinct_keys.items()
    )
    return (
        readings.select(log, sources=None, classification=None)
        .groupBy(to_date("time").alias("reading_day"), "type_code", "classification")
        .agg(count("*").alias("n_rows"), *estimates)
    )


def reconcile(file_hours: DataFrame, log: DataFrame) -> DataFrame:
    """Compare the volumes in the history files with those in the feed, per series and source."""
    join_keys = ["item_id", "type_code", "time"]
    file_rows = file_hours.withColumn("type_code", codes.type_code("source_name"))
    feed_rows = reading_log.current(readings.select(log), ["volume"])
    joined = file_rows.selectExpr(*join_keys, "volume AS filed").join(
        feed_rows.selectExpr(*join_keys, "volume AS fed"), join_keys, "full"
    )
    return (
        joined.where("filed IS NOT NULL OR fed IS NOT NULL")
        .groupBy("item_id", codes.source_name("type_code").alias("source_name"))
        .agg(
            *to_aliased_columns(
                n_both="count(filed - fed)",
                n_files_only="count_if(fed IS NULL)",
                n_feed_only="count_if(filed IS NULL)",
                n_differ="count_if(filed <> fed)",
                max_abs_diff="max(abs(filed - fed))",
            )
        )
    )


def compare_temperature_sources(
    modelled: DataFrame, series_stations: DataFrame, observed: DataFrame
) -> DataFrame:
    """Compute error metrics of the weather model's temperature against station observations, per series."""
    # Force sort-merge joins: Spark underestimates the size of unpacked rows and would otherwise broadcast them.
    differences = (
        modelled.selectExpr("item_id", "time", "air_temperature AS modelled")
        .join(series_stations.hint("merge"), "item_id")
        .join(observed.hint("merge"), ["station_id", "time"])
        .selectExpr("item_id", "station_id", "modelled - air_temperature AS difference")
    )
    return (
        differences.where("difference IS NOT NULL")
        .groupBy("item_id", "station_id")
        .agg(
            *to_aliased_columns(
                n_hours="count(*)",
                bias="IF(abs(avg(difference)) < 1e-9, 0, avg(difference))",
                rmse="sqrt(avg(difference * difference))",
                max_abs_diff="max(abs(difference))",
            )
        )
    )


def production_forecast_errors(log: DataFrame) -> DataFrame:
    """Compute error metrics of the production forecasts against measurements, per series, source and lead day.

    A single aggregation selects each hour's measurement and its latest forecast for each lead day,
    which avoids a self-join.
    """
    rows = readings.select(log, codes.PRODUCTION_SOURCES, classification=None)
    lead_day = datediff(to_date("time"), to_date("landed_at")) + 1
    is_forecast = (col("classification") == codes.FORECAST) & lead_day.between(
        1, HORIZON_DAYS
    )
    slot = when(col("classification") == codes.MEASURED, 0).when(is_forecast, lead_day)
    rows = rows.withColumns(
        {"slot": slot, "delivery": struct(*readings.DELIVERY_ORDER, "volume")}
    )
    actual, *forecasts = (
        f"max(IF(slot = {day}, delivery, NULL)).volume"
        for day in range(HORIZON_DAYS + 1)
    )
    hours = (
        rows.where("slot IS NOT NULL")
        .groupBy(*reading_log.READING_KEYS)
        .agg(
            *to_aliased_columns(
                actual=actual, forecasts=f"array({', '.join(forecasts)})"
            )
        )
    )
    pairs = hours.where("actual IS NOT NULL").selectExpr(
        "*", "posexplode(forecasts) AS (days_ahead, forecast)"
    )
    return (
        pairs.where("forecast IS NOT NULL")
        .groupBy(
            "item_id",
            codes.source_name("type_code").alias("source_name"),
            *to_aliased_columns(lead_day="days_ahead + 1"),
        )
        .agg(
            *to_aliased_columns(
                n_pairs="count(*)",
                bias="avg(forecast - actual)",
                mae="avg(abs(forecast - actual))",
                wape="try_divide(sum(abs(forecast - actual)), sum(abs(actual)))",
            )
        )
    )
