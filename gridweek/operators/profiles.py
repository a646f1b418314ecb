"""Descriptive statistics for the measured series: totals, quantiles, drift and seasonality.

Input DataFrames have one row per series and hour.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    flatten,
    hour,
    percentile_approx,
    sort_array,
    to_date,
    try_divide,
    unix_date,
    weekday,
    when,
)

from gridweek.functions.columns import to_aliased_columns
from gridweek.functions.kernels import series_udf
from gridweek.operators.panel import Panel
from gridweek.operators.timeline import with_recency
from gridweek.settings import HORIZON, LOOKBACK_DAYS, TARGET

_QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9}
# At this accuracy, the quantile sketch has a relative rank error of at most 0.1%.
_SKETCH_ACCURACY = 1000
_DRIFT_MEASURES = (TARGET, "air_temperature", "volume_green")


def emission_aggregates(volume_col: str) -> list[Column]:
    """Return aggregate columns for the hour count, total production and total emissions."""
    return to_aliased_columns(
        n_hours="count(*)",
        total_kwh=f"sum({volume_col})",
        co2_kg=f"sum({volume_col} * {TARGET})",
    )


def emission_totals(hourly_df: DataFrame) -> DataFrame:
    """Compute daily production, emissions, weighted emission factor and green share, with a monthly rollup."""
    green_sums = to_aliased_columns(
        green_kwh="sum(volume_green)",
        green_base="sum(IF(volume_green IS NULL, NULL, total_volume))",
    )
    daily_df = (
        hourly_df.where(f"total_volume > 0 AND {TARGET} IS NOT NULL")
        .groupBy("item_id", to_date("time").alias("day"))
        .agg(*emission_aggregates("total_volume"), *green_sums)
    )
    return (
        daily_df.selectExpr(
            "*",
            "stack(2, 'day', day, 'month', trunc(day, 'month')) AS (grain, period_start)",
        )
        .groupBy("item_id", "grain", "period_start")
        .agg(
            *to_aliased_columns(
                n_hours="sum(n_hours)",
                total_kwh="sum(total_kwh)",
                co2_kg="sum(co2_kg)",
                weighted_factor="sum(co2_kg) / sum(total_kwh)",
                green_share="sum(green_kwh) / sum(green_base)",
            )
        )
    )


def hour_of_week_quantiles(hourly_df: DataFrame) -> DataFrame:
    """Compute approximate target quantiles for each hour of the week, across all series."""
    quantiles = percentile_approx(TARGET, list(_QUANTILES.values()), _SKETCH_ACCURACY)
    return (
        hourly_df.where(col(TARGET).isNotNull())
        .groupBy(
            weekday("time").alias("day_of_week"), hour("time").alias("hour_of_day")
        )
        .agg(
            count("*").alias("n_values"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def rolling_runup_quantiles(hourly_df: DataFrame) -> DataFrame:
    """Compute target quantiles over the preceding 28 days for each series and day.

    The window slides by day rather than by hour and holds at most 672 values. At that size, sorting is
    cheaper than merging sketches and gives exact results.
    """
    daily_df = hourly_df.groupBy("item_id", to_date("time").alias("as_of")).agg(
        collect_list(TARGET).alias("day_values")
    )
    lookback_window = (
        Window.partitionBy("item_id")
        .orderBy(unix_date("as_of"))
        .rangeBetween(-LOOKBACK_DAYS, -1)
    )
    samples_df = daily_df.withColumn(
        "sample", flatten(collect_list("day_values").over(lookback_window))
    ).where("size(sample) > 0")
    quantiles = {
        name: f"element_at(sample, int(ceil({level} * size(sample))))"
        for name, level in _QUANTILES.items()
    }
    return samples_df.withColumn("sample", sort_array("sample")).select(
        "item_id",
        "as_of",
        *to_aliased_columns(n_values="bigint(size(sample))", **quantiles),
    )


def compute_drift(hourly_df: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the last 28 days and all earlier data, per series and measure."""
    unpivoted_df = with_recency(hourly_df).unpivot(
        ["item_id", "recent"], list(_DRIFT_MEASURES), "measure_name", "value"
    )
    cumulative_window = Window.partitionBy("item_id", "measure_name").orderBy("value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    recent = when(col("recent"), col("value"))
    earlier = when(~col("recent"), col("value"))

    def empirical_cdf(sample: Column) -> Column:
        return try_divide(
            count(sample).over(cumulative_window), count(sample).over(full_window)
        )

    return (
        unpivoted_df.where("value IS NOT NULL")
        .withColumn("distance", F.abs(empirical_cdf(recent) - empirical_cdf(earlier)))
        .groupBy("item_id", "measure_name")
        .agg(
            count(earlier).alias("n_earlier"),
            count(recent).alias("n_recent"),
            avg(earlier).alias("mean_earlier"),
            avg(recent).alias("mean_recent"),
            F.max("distance").alias("ks_distance"),
        )
        .where("n_earlier > 0 AND n_recent > 0")
    )


def compute_autocorrelation(panel: Panel, max_lag: int = HORIZON) -> DataFrame:
    """Compute the autocorrelation of the filled target at each lag up to ``max_lag``, skipping constant series."""

    def autocorrelate(
        values: np.ndarray, repeated_indexes: np.ndarray, repeat_counts: np.ndarray
    ) -> tuple[np.ndarray]:
        centred = values - (values.sum() + values[repeated_indexes] @ repeat_counts) / (
            len(values) + repeat_counts.sum()
        )
        n_lags = min(max_lag, len(values) - 1)
        # The target is constant within a long gap, so the omitted hours contribute equally to every lag.
        lag_products = (
            np.correlate(np.pad(centred, (0, n_lags)), centred)
            + centred[repeated_indexes] ** 2 @ repeat_counts
        )
        return (lag_products[1:] / lag_products[0],)

    acf_col = series_udf(autocorrelate, "by_lag array<double>")(
        "target", "repeated.t", "repeated.more"
    )
    acf_df = (
        panel.where("array_min(target) < array_max(target)")
        .add_column("result", acf_col)
        .rows
    )
    lags_df = acf_df.selectExpr(
        *panel.keys,
        "span AS n_hours",
        "posexplode_outer(result.by_lag) AS (index, value)",
    )
    output_cols = to_aliased_columns(
        lag_hours="index + 1", n_pairs="n_hours - index - 1L", autocorrelation="value"
    )
    return lags_df.select(*panel.keys, *output_cols)
