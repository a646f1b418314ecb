"""Empirical deciles, estimated from observed values without assuming normality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, percentile, pmod

from gridweek.functions.clock import add_hours, hours_between
from gridweek.operators.timeline import with_recency
from gridweek.settings import DECILES, HORIZON, SEASONAL_PERIOD, TARGET


def forecast_by_hour_of_day(hourly_df: DataFrame) -> DataFrame:
    """Forecast each hour using the mean and deciles of the same hour of day over the last 28 days."""
    first_step = pmod(hours_between("series_end", "time") - 1, SEASONAL_PERIOD) + 1
    stats_df = (
        with_recency(hourly_df)
        .where(col("recent") & col(TARGET).isNotNull())
        .groupBy("item_id", "series_end", first_step.alias("first_step"))
        .agg(
            count("*").cast("int").alias("n_values"),
            avg(TARGET).alias("mean"),
            *_exact_deciles(col(TARGET)),
        )
    )
    steps_df = stats_df.selectExpr(
        "*", f"explode(sequence(first_step, {HORIZON}, {SEASONAL_PERIOD})) AS step"
    )
    return steps_df.select(
        "item_id",
        add_hours("series_end", "step").alias("time"),
        "step",
        "n_values",
        "mean",
        *DECILES,
    )


def calibrate(forecasts: DataFrame, validation: DataFrame) -> DataFrame:
    """Build prediction intervals around ``mean`` from each series' errors in its validation week."""
    error = col("actual") - col("mean")
    error_deciles_df = (
        validation.where(col("actual").isNotNull())
        .groupBy("item_id")
        .agg(count("*").cast("int").alias("n_errors"), *_exact_deciles(error))
    )
    decile_exprs = (f"mean + {decile} AS {decile}" for decile in DECILES)
    return (
        forecasts.select("item_id", "time", "mean")
        .join(error_deciles_df, "item_id")
        .selectExpr("item_id", "time", "n_errors", "mean", *decile_exprs)
    )


def _exact_deciles(value: Column) -> list[Column]:
    """Return exact, interpolated deciles. This is cheap because no group exceeds a week of hourly rows."""
    deciles = percentile(value, list(DECILES.values()))
    return [deciles[index].alias(name) for index, name in enumerate(DECILES)]
