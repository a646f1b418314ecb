"""Estimate production forecast errors from the reading log, and backtest the daily prediction intervals."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from gridweek.evaluation import scores
from gridweek.models.covariate_errors import CovariateErrors, widened
from gridweek.models.forecaster import COVARIATE_VARIANCE, Forecaster
from gridweek.operators import forecast_issues
from gridweek.plans import prediction
from gridweek.plans.inputs import summarize_arrivals
from gridweek.plans.run_weather import OWN_PACK, WeatherChoice
from gridweek.settings import SEASONAL_PERIOD
from gridweek.sources.readings import read_reading_log
from gridweek.storage.model_store import ModelStore
from gridweek.storage.reports import Reports
from gridweek.storage.workspace import stage


def calibrate(
    spark: SparkSession,
    data_folder: str,
    model_folder: str,
    start: date | None = None,
    end: date | None = None,
) -> CovariateErrors:
    """Update the stored forecaster's covariate errors by comparing logged production forecasts with measurements.

    Only hours within the period and data that landed before ``end`` are used. No model is retrained.
    Covariates with insufficient data in the log keep their existing error estimates.
    """
    store = ModelStore(spark, model_folder)
    forecaster = Forecaster.load(store)
    revisions_df = forecast_issues.compute_revisions(
        forecast_issues.issues_from_log(
            read_reading_log(spark, data_folder), start, end
        )
    )
    fitted_errors = CovariateErrors.fit(
        revisions_df.where(col("against_day") == forecast_issues.MEASUREMENT_LEAD_DAY)
    )
    errors = forecaster.covariate_errors.updated(fitted_errors)
    if errors != forecaster.covariate_errors:
        replace(forecaster, covariate_errors=errors).save(store)
    return errors


def evaluate_band_coverage(
    spark: SparkSession,
    data_folder: str,
    model_folder: str,
    reports: Reports,
    weather_from: WeatherChoice = OWN_PACK,
) -> DataFrame:
    """Forecast all landed run dates without publishing, and compute interval coverage per series and lead day.

    ``widened`` distinguishes the daily job's intervals from the raw model intervals, which ignore covariate uncertainty.
    """
    forecaster = prediction.load_daily_forecaster(spark, model_folder)
    run_dates = sorted(summarize_arrivals(spark, data_folder))
    _, panel = prediction.prepare_runs(
        spark, data_folder, run_dates, forecaster.spec, reports, weather_from
    )
    actuals_df = prediction.read_actuals(spark, data_folder, run_dates)
    forecasts_df = forecaster.predict_with_variance(panel).drop("actual")
    raw_intervals_df = stage(
        forecasts_df.join(actuals_df.hint("merge"), ["item_id", "time"]), "scored-runs"
    )
    intervals_df = raw_intervals_df.withColumn("widened", lit(False)).unionByName(
        widened(raw_intervals_df, COVARIATE_VARIANCE).withColumn("widened", lit(True))
    )
    with_lead_day_df = intervals_df.withColumn(
        "lead_day", expr(f"int(ceil(step / {SEASONAL_PERIOD}))")
    )
    return scores.compute_interval_coverage(
        with_lead_day_df, ["item_id", "lead_day", "widened"]
    )
