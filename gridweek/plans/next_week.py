"""Jobs that build next week's covariates and forecasts for series delivered in wide format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from gridweek.evaluation import blending
from gridweek.models.base import forecast, with_weighted_ensemble
from gridweek.models.catalog import CLASSICAL_MODELS, prepare_models
from gridweek.operators.panel import (
    PackedSeries,
    Panel,
    build_forecast_panel,
    known_covariates,
    get_last_filled_hours,
    uncovered_hours,
)
from gridweek.storage.reports import Reports


def build_horizon_covariates(
    hourly_df: DataFrame, future_covariates_df: DataFrame, reports: Reports
) -> DataFrame:
    """Return the hourly covariates for the week after each series ends, along with the series' ``last_value``.

    Series whose future covariates do not cover the full week are excluded and reported in ``uncovered_hours``.
    """
    panel = build_forecast_panel(
        get_last_filled_hours(hourly_df), future_covariates_df
    ).staged("horizons")
    reports.write(uncovered_hours=uncovered_hours(panel))
    return panel.where("covered").horizon("last_value", **known_covariates())


def forecast_with_ensemble(
    hourly_df: DataFrame, future_covariates_df: DataFrame, reports: Reports
) -> DataFrame:
    """Select an ensemble of classical models on the last week, refit on the full history, and forecast the next week.

    Series that cannot be forecast are reported in ``skipped_series``.
    """
    series = PackedSeries.with_announced(hourly_df, future_covariates_df).staged()
    selections = blending.run_greedy_selection(
        forecast(*prepare_models(CLASSICAL_MODELS, series.held_out())), CLASSICAL_MODELS
    )
    panel = filter_forecastable(
        series.whole(),
        reports,
        None if selections else "no series could validate the blend",
    )

    # If no model was selected, every series is skipped and the uniform weights only define the empty result's schema.
    weights = blending.compute_selection_weights(
        selections
    ) or blending.get_uniform_weights(CLASSICAL_MODELS)
    return with_weighted_ensemble(
        forecast(*prepare_models(weights, panel)), weights, "blend"
    ).select("item_id", "time", "blend.*")


def filter_forecastable(
    panel: Panel, reports: Reports, skip_all_reason: str | None = None
) -> Panel:
    """Keep series that have a target value and complete future covariates, or none if ``skip_all_reason`` is set.

    Excluded series are reported in ``skipped_series``.
    """
    reason = (
        when(isnull("last_value"), "no emission factor")
        .when(~col("covered"), "the covariates do not cover the week")
        .otherwise(lit(skip_all_reason))
    )
    reports.write(
        skipped_series=panel.rows.select(*panel.keys, reason.alias("reason")).where(
            "reason IS NOT NULL"
        )
    )
    return panel.where(reason.isNull())
