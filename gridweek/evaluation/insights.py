"""Analyses of fits and forecasts: covariate attribution, lowest-emission windows and outlier detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, to_date, when

from gridweek.functions.arrays import median
from gridweek.functions.columns import to_aliased_columns
from gridweek.models import regression
from gridweek.operators.panel import OBSERVED_HOURS, Panel

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normal errors.
_MAD_TO_SIGMA = 1.4826
_MIN_MAD = 1e-6
_TIE_TOLERANCE = 1e-9


def explain(panel: Panel) -> DataFrame:
    """Decompose each day of the regression forecast into a baseline and one effect per covariate."""
    effect_exprs = {
        f"{name.removeprefix('coef_')}_effect": f"coefficients[{index}] * deviations[{index}][t]"
        for index, name in enumerate(regression.get_terms(panel.spec))
    }
    hourly_df = regression.with_fit(panel.fittable().where("covered")).horizon(
        "level", **effect_exprs, day_mean="expected[t]"
    )
    return hourly_df.groupBy(*panel.keys, to_date("time").alias("forecast_day")).agg(
        *to_aliased_columns(n_hours="int(count(*))", baseline="first(level)"),
        *(avg(name).alias(name) for name in (*effect_exprs, "day_mean")),
    )


def find_lowest_emission_windows(
    forecasts_df: DataFrame, window_hours: int = 3
) -> DataFrame:
    """Find the ``window_hours`` consecutive hours with the lowest average ``mean`` per series and day.

    Ties are broken by the earliest start time.
    """
    day_window = Window.partitionBy("item_id", "forecast_day")
    rolling_window = day_window.orderBy("time").rowsBetween(
        Window.currentRow, window_hours - 1
    )
    candidates_df = (
        forecasts_df.withColumn("forecast_day", to_date("time"))
        .withColumn(
            "value",
            when(
                count("*").over(rolling_window) == window_hours,
                avg("mean").over(rolling_window),
            ),
        )
        .withColumn(
            "best_start",
            when(
                col("value") <= F.min("value").over(day_window) + _TIE_TOLERANCE,
                col("time"),
            ),
        )
    )
    daily_df = candidates_df.groupBy("item_id", "forecast_day").agg(
        *to_aliased_columns(
            window_start="min(best_start)",
            window_mean="min_by(value, best_start)",
            day_mean="avg(mean)",
            n_hours="int(count(*))",
        )
    )
    return daily_df.where("window_start IS NOT NULL")


def detect_outliers(panel: Panel, threshold: float = 4) -> DataFrame:
    """Return observed hours whose residual has an absolute robust z-score (median/MAD) above ``threshold``."""
    scored_df = (
        regression.with_fit(panel.fittable())
        .add(misses=f"transform({OBSERVED_HOURS}, t -> actual[t] - expected[t])")
        .add(usual_miss=median("misses"))
        .add(deviation=median("transform(misses, miss -> abs(miss - usual_miss))"))
        .where(f"deviation >= {_MIN_MAD}")
        .past(
            **{panel.spec.target: "actual[t]"},
            expected="expected[t]",
            score=f"(actual[t] - expected[t] - usual_miss) / ({_MAD_TO_SIGMA} * deviation)",
        )
    )
    return scored_df.where(F.abs("score") > threshold).drop("step")
