"""Replay past runs on point-in-time data to measure how much error came from the energy production forecasts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from gridweek.functions import codes
from gridweek.functions.arrays import least_squares, mean
from gridweek.functions.columns import to_aliased_columns
from gridweek.functions.covariates import with_covariates
from gridweek.models.regression import RIDGE
from gridweek.operators import reading_log
from gridweek.operators.align import pivot_sources
from gridweek.operators.panel import Panel
from gridweek.settings import HORIZON_DAYS, MIN_HISTORY, TARGET
from gridweek.sources import readings

_RUN_KEYS = ["run_date", "item_id"]
_HAS_ACTUALS_FILTER = f"{TARGET} IS NOT NULL AND volume_green IS NOT NULL"


def replay_runs(log_df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Compare a regression's MAE using forecast versus measured green volume, per run, series and lead day.

    The regression is fitted only on the history available on the morning of the run. Missing values are not imputed.
    """
    fits_df = _fit_regressions(
        with_covariates(reading_log.replay_runup(log_df, run_dates)).where(
            _HAS_ACTUALS_FILTER
        )
    )
    horizon_df = with_covariates(reading_log.replay_horizon(log_df, run_dates)).where(
        "volume_green IS NOT NULL"
    )
    period = min(run_dates), max(run_dates) + timedelta(HORIZON_DAYS)
    readings_df = readings.select(log_df, codes.ALL_SOURCES, codes.MEASURED, *period)
    measured_df = with_covariates(
        pivot_sources(readings_df, codes.ALL_SOURCES, readings.DELIVERY_ORDER)
    ).where(_HAS_ACTUALS_FILTER)
    actuals_df = measured_df.selectExpr(
        "item_id", "time", f"{TARGET} AS actual", "volume_green AS measured_green"
    )

    def mae_expr(green_col: str) -> str:
        effects = f"slopes[0] * ({green_col} - centres[0]) + slopes[1] * (double(weekend) - centres[1])"
        return f"avg(abs(level + {effects} - actual))"

    hourly_df = horizon_df.join(actuals_df, ["item_id", "time"]).join(
        fits_df, _RUN_KEYS
    )
    by_lead_day = hourly_df.groupBy(
        *_RUN_KEYS,
        *to_aliased_columns(lead_day="datediff(to_date(time), run_date) + 1"),
        "n_fit",
    )
    return by_lead_day.agg(
        *to_aliased_columns(
            n_scored="count(*)",
            mae_as_known=mae_expr("volume_green"),
            mae_hindsight=mae_expr("measured_green"),
        )
    )


def _fit_regressions(history_df: DataFrame) -> DataFrame:
    """Regress the target on green volume and the weekend flag, per run and series.

    Each history has at most 672 hours, so it is safe to collect into a single row.
    """
    observation = struct(
        "time", TARGET, "volume_green", col("weekend").cast("double").alias("weekend")
    )
    panel = Panel(
        history_df.groupBy(_RUN_KEYS).agg(
            sort_array(collect_list(observation)).alias("seen")
        ),
        tuple(_RUN_KEYS),
    )
    covariates = "array(seen.volume_green, seen.weekend)"
    centered_covariates = f"zip_with({covariates}, centres, (hours, centre) -> transform(hours, value -> value - centre))"
    fitted = (
        panel.where(f"size(seen) >= {MIN_HISTORY}")
        .add(
            level=mean(f"seen.{TARGET}"),
            centres=f"transform({covariates}, hours -> {mean('hours')})",
        )
        .add(
            slopes=least_squares(
                centered_covariates,
                f"transform(seen.{TARGET}, value -> value - level)",
                RIDGE,
            )
        )
    )
    return fitted.rows.selectExpr(
        *_RUN_KEYS, "bigint(size(seen)) AS n_fit", "level", "centres", "slopes"
    )
