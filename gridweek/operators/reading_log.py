"""Views of the reading log: current state, point-in-time snapshots and revision history.

A frequently polled series can have a row count per hour that grows with the log. To avoid skew, windows
never run over all raw records of a key: records are first aggregated or partitioned by landing hour.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    when,
)

from gridweek.functions import codes
from gridweek.functions.clock import (
    add_hours,
    start_of_day,
    start_of_hour,
    is_in_day_window,
)
from gridweek.operators.align import HOUR, pivot_sources
from gridweek.operators.latest import get_latest_records
from gridweek.operators.sizing import repartition_for_aggregation
from gridweek.settings import HORIZON_DAYS, LOOKBACK_DAYS
from gridweek.sources import readings
from gridweek.sources.readings import DELIVERY_ORDER

READING_KEYS = ("item_id", "type_code", "time")
VALUES = ("volume", "emissionfactor")

# The hour of the day, in UTC, at which the daily run starts.
RUN_HOUR = 6

_QUARTERS_PER_HOUR = 4


def current(readings_df: DataFrame, value_cols: Sequence[str] = VALUES) -> DataFrame:
    """Return the latest record for each series, type code and time."""
    return get_latest_records(
        readings_df.select(*READING_KEYS, *DELIVERY_ORDER, *value_cols),
        READING_KEYS,
        DELIVERY_ORDER,
    )


def pivot_latest_measurements(
    log_df: DataFrame, sources: Sequence[str] = codes.ALL_SOURCES
) -> DataFrame:
    """Pivot the latest measurements by source. ``n_sources`` counts the sources with a record for the hour."""
    n_sources = sum(
        F.max((col("type_code") == code).cast("int"))
        for code in codes.get_type_codes(sources)
    )
    return pivot_sources(
        readings.select(log_df, sources), sources, DELIVERY_ORDER, n_sources=n_sources
    )


def replay_runup(log_df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return the measurements in each run date's lookback window, as of the start of that run."""
    return _replay_as_of_runs(
        log_df, run_dates, codes.ALL_SOURCES, codes.MEASURED, LOOKBACK_DAYS, 0
    )


def replay_horizon(log_df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return the production forecasts as of the start of each run. Use ``oldest_landed_at`` to detect stale forecasts."""
    sources = codes.PRODUCTION_SOURCES
    latest_landed_cols = (
        F.max(when(col("source_name") == source, col("landed_at")))
        for source in sources
    )
    return _replay_as_of_runs(
        log_df,
        run_dates,
        sources,
        codes.FORECAST,
        0,
        HORIZON_DAYS,
        oldest_landed_at=least(*latest_landed_cols),
    )


def quarters_to_hours(log_df: DataFrame) -> DataFrame:
    """Aggregate quarter-hourly measurements by hour with a volume-weighted factor. Incomplete hours are not scaled up."""
    quarter_hourly_df = current(
        readings.select(log_df, sources=None, granularity=codes.QUARTER_HOURLY)
    )
    weight = when(
        (col("volume") > 0) & col("emissionfactor").isNotNull(), col("volume")
    )
    return quarter_hourly_df.groupBy(
        "item_id", "type_code", start_of_hour("time").alias("time")
    ).agg(
        count("volume").cast("int").alias("n_quarters"),
        F.sum("volume").alias("volume"),
        (F.sum(weight * col("emissionfactor")) / F.sum(weight)).alias("emissionfactor"),
        (count("volume") == _QUARTERS_PER_HOUR).alias("complete"),
    )


def revisions(log_df: DataFrame) -> DataFrame:
    """Return every version of each hourly measurement with its validity period (SCD Type 2).

    Consecutive duplicates are dropped in two passes: within each landing hour, then across landing
    hours. The second pass only processes actual changes plus one row per landing hour.
    """
    readings_df = (
        readings.select(log_df, sources=None)
        .select(*READING_KEYS, *DELIVERY_ORDER, *VALUES)
        .distinct()
    )
    changes_df = _drop_consecutive_duplicates(
        _drop_consecutive_duplicates(
            readings_df, *READING_KEYS, start_of_hour("landed_at")
        ),
        *READING_KEYS,
    )
    version_window = Window.partitionBy(*READING_KEYS).orderBy(*DELIVERY_ORDER)
    return changes_df.select(
        *READING_KEYS,
        row_number().over(version_window).alias("version_no"),
        *VALUES,
        col("landed_at").alias("known_from"),
        lead("landed_at").over(version_window).alias("known_to"),
    )


def _drop_consecutive_duplicates(
    readings_df: DataFrame, *partition_cols: Column | str
) -> DataFrame:
    """Keep the first record of each window partition and any record whose values differ from the previous one."""
    delivery_window = Window.partitionBy(*partition_cols).orderBy(*DELIVERY_ORDER)
    is_changed = lag("landed_at").over(delivery_window).isNull()
    for value_col in VALUES:
        is_changed |= ~col(value_col).eqNullSafe(lag(value_col).over(delivery_window))
    return (
        readings_df.withColumn("changed", is_changed).where("changed").drop("changed")
    )


def _replay_as_of_runs(
    log_df: DataFrame,
    run_dates: Sequence[date],
    sources: Sequence[str],
    classification: int,
    days_before: int,
    days_after: int,
    **aggregates: Column,
) -> DataFrame:
    """Pivot the readings as of each run. Repartitions before exploding by run date to avoid shuffling the copies."""
    start = min(run_dates) - timedelta(days_before)
    end = max(run_dates) + timedelta(days_after)
    max_fanout = min(len(run_dates), days_before + days_after)
    as_of_df = (
        repartition_for_aggregation(
            readings.select(log_df, sources, classification, start, end),
            HOUR,
            weight=max_fanout,
        )
        .withColumn("run_date", explode(lit(sorted(set(run_dates)))))
        .where(is_in_day_window("time", "run_date", days_before, days_after))
        .where(col("landed_at") <= add_hours(start_of_day("run_date"), RUN_HOUR))
    )
    return pivot_sources(
        as_of_df,
        sources,
        DELIVERY_ORDER,
        ("item_id", "run_date", "time"),
        dealt=True,
        **aggregates,
    )
