"""Accuracy metrics for forecasts with an ``actual`` column. Hours with a null actual are not scored.

The weighted quantile loss (``wql``) is twice the pinball loss, averaged over the deciles and normalized
by the sum of absolute actuals. MASE follows Hyndman and Koehler (2006).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    posexplode,
    sort_array,
    struct,
)

from gridweek.functions.columns import double, to_aliased_columns
from gridweek.settings import DECILES, SEASONAL_PERIOD

LEADERBOARD_COLUMNS = ("model_name", "n_series", "n_scored", "mae", "wql", "model_rank")

# Losses are compared at this precision so that floating-point summation order cannot break ties.
TIE_DECIMALS = 9

_BAND_TOLERANCE = 1e-9


def pinball(error: str, quantile_level: str) -> str:
    """Return a SQL expression for the pinball loss at ``quantile_level``. ``error`` is actual minus predicted."""
    return f"greatest({quantile_level} * ({error}), ({quantile_level} - 1) * ({error}))"


_DECILE_LOSS = " + ".join(
    pinball(f"actual - {name}", double(level)) for name, level in DECILES.items()
)
_WQL = f"try_divide(2 * sum({_DECILE_LOSS}) / {len(DECILES)}, sum(abs(actual)))"
_BIAS = "avg(mean - actual)"
_MAE = "avg(abs(mean - actual))"
_RMSE = "sqrt(avg(pow(mean - actual, 2)))"


def score_per_series(forecasts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute MAE, RMSE, MASE and WQL per series and model. ``naive_error`` is the series' MASE denominator."""
    metrics = {
        "mae": _MAE,
        "rmse": _RMSE,
        "mase": f"try_divide({_MAE}, first(naive_error))",
        "wql": _WQL,
    }
    return forecasts_df.groupBy(*keys, "model_name").agg(
        *to_aliased_columns(n_scored="count(actual)", **metrics)
    )


def score_pooled(forecasts_df: DataFrame) -> DataFrame:
    """Compute metrics per model, pooled across series with every hour weighted equally."""
    return forecasts_df.groupBy("model_name").agg(
        *to_aliased_columns(
            n_series="count(DISTINCT item_id)",
            n_scored="count(actual)",
            mae=_MAE,
            wql=_WQL,
        )
    )


def ranked(scores_df: DataFrame) -> DataFrame:
    """Add ``model_rank`` to a table with one row per model: ascending loss, nulls last, ties broken by name."""
    entry = struct(
        isnull("wql"),
        F.round("wql", TIE_DECIMALS),
        "model_name",
        struct("*").alias("scores"),
    )
    leaderboard_df = scores_df.agg(sort_array(collect_list(entry)).alias("entries"))
    exploded_df = leaderboard_df.select(posexplode("entries").alias("place", "entry"))
    return exploded_df.select("entry.scores.*", (col("place") + 1).alias("model_rank"))


def score_by_lead_day(forecasts_df: DataFrame) -> DataFrame:
    """Compute error metrics and the 80% prediction interval's coverage and width, per model and lead day."""
    return (
        forecasts_df.where("actual IS NOT NULL")
        .groupBy(
            "model_name",
            *to_aliased_columns(lead_day=f"int(ceil(step / {SEASONAL_PERIOD}))"),
        )
        .agg(
            *to_aliased_columns(
                n_scored="count(*)",
                bias=_BIAS,
                mae=_MAE,
                rmse=_RMSE,
                coverage_80=_coverage_expr(_BAND_TOLERANCE),
                band_width="avg(q90 - q10)",
            )
        )
    )


def compute_interval_coverage(
    forecasts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute, per group, the fraction of actuals within, below and above the 80% interval, its mean width, and WQL."""
    rate_exprs = {
        "coverage_80": _coverage_expr(0),
        "below": "avg(int(actual < q10))",
        "above": "avg(int(actual > q90))",
    }
    grouped = forecasts_df.where("actual IS NOT NULL").groupBy(*keys)
    return grouped.agg(
        *to_aliased_columns(
            n_scored="count(*)", **rate_exprs, band_width="avg(q90 - q10)", wql=_WQL
        )
    )


def score_published_predictions(
    predictions_df: DataFrame, actuals_df: DataFrame
) -> DataFrame:
    """Score published predictions against ``actuals_df`` per forecast date, series and lead day."""
    return (
        predictions_df.join(actuals_df.where("actual IS NOT NULL"), ["item_id", "time"])
        .groupBy(
            "forecast_date",
            "item_id",
            *to_aliased_columns(lead_day="datediff(to_date(time), forecast_date) + 1"),
        )
        .agg(
            *to_aliased_columns(
                n_scored="count(*)",
                actual_mean="avg(actual)",
                bias=_BIAS,
                mae=_MAE,
                coverage_80=_coverage_expr(0),
            )
        )
    )


def _coverage_expr(tolerance: float) -> str:
    return f"avg(int(actual BETWEEN q10 - {double(tolerance)} AND q90 + {double(tolerance)}))"
