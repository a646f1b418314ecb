"""The daily job: apply the stored forecaster to the landed data and publish the result."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, lag, lead, to_date

from gridweek.evaluation import scores
from gridweek.functions.clock import add_hours
from gridweek.functions.codes import MEASURED, MIX
from gridweek.models.base import FORECAST_COLUMNS
from gridweek.models.forecaster import Forecaster
from gridweek.operators import reading_log
from gridweek.operators.panel import Panel, build_panel_at_origin
from gridweek.plans.inputs import RUN_KEYS, DailyInputs, summarize_arrivals, origin
from gridweek.plans.run_weather import OWN_PACK, WeatherChoice
from gridweek.settings import HORIZON, HORIZON_DAYS, TARGET, ForecastSpec
from gridweek.sources import readings
from gridweek.storage.bundles import (
    PREDICTION,
    PRODUCTION_FORECAST,
    RUNUP_DATA,
    ForecastArchive,
)
from gridweek.storage.model_store import ModelStore
from gridweek.storage.reports import Reports
from gridweek.storage.workspace import concurrently, stage

logger = logging.getLogger(__name__)


class NoInputDataError(LookupError):
    """Raised when no API pages have landed for a run date."""


def predict(
    spark: SparkSession,
    data_folder: str,
    run_date: date,
    model_folder: str,
    output_folder: str,
    reports: Reports,
    weather_from: WeatherChoice = OWN_PACK,
) -> DataFrame:
    """Publish the bundle for one run date, overwriting any existing one, and return its predictions.

    Series that cannot be forecast are reported in ``skipped_series`` and do not fail the run. A date with no
    pages is reported in ``skipped_dates`` and raises ``NoInputDataError``, leaving any existing bundle unchanged.
    """
    archive = ForecastArchive(spark, output_folder)
    forecaster, input_summaries = concurrently(
        spark,
        lambda: load_daily_forecaster(spark, model_folder),
        lambda: summarize_arrivals(spark, data_folder, [run_date]),
    )
    if not input_summaries:
        reports.write(
            skipped_dates=spark.sql(
                "SELECT ? AS run_date, 'no page has landed' AS reason", [run_date]
            )
        )
        raise NoInputDataError(f"No page of {run_date} has landed in {data_folder}")
    _forecast_and_publish(
        spark,
        data_folder,
        _with_weather_choice(input_summaries, weather_from),
        forecaster,
        archive,
        reports,
        weather_from,
    )
    return archive.read(PREDICTION, [run_date])


def backfill(
    spark: SparkSession,
    data_folder: str,
    model_folder: str,
    output_folder: str,
    report_folder: str | None = None,
    batch_size: int = 7,
    weather_from: WeatherChoice = OWN_PACK,
) -> list[date]:
    """Publish every landed run date whose bundle is missing or stale, and return those dates.

    Dates are processed in batches that share one pass over the inputs. Each date is committed separately, so an
    interrupted job resumes with the remaining dates.
    """
    archive = ForecastArchive(spark, output_folder)
    forecaster = load_daily_forecaster(spark, model_folder)
    archive.finish_stopped_runs()
    input_summaries = _with_weather_choice(
        summarize_arrivals(spark, data_folder), weather_from
    )
    pending_dates = sorted(
        run_date
        for run_date, summary in input_summaries.items()
        if archive.inputs_of(run_date) != summary
    )
    for run_dates in batched(pending_dates, batch_size):
        batch_summaries = {
            run_date: input_summaries[run_date] for run_date in run_dates
        }
        _forecast_and_publish(
            spark,
            data_folder,
            batch_summaries,
            forecaster,
            archive,
            Reports(spark, report_folder),
            weather_from,
        )
    return pending_dates


def score_published(
    spark: SparkSession, data_folder: str, output_folder: str
) -> DataFrame:
    """Score all published predictions against the emission factors that were measured afterwards."""
    archive = ForecastArchive(spark, output_folder)
    return scores.score_published_predictions(
        archive.read(PREDICTION), read_actuals(spark, data_folder, archive.dates())
    )


def read_actuals(
    spark: SparkSession, data_folder: str, run_dates: Sequence[date]
) -> DataFrame:
    """Read the ``actual`` emission factors for the period spanning the forecast horizons of the run dates."""
    period = (
        (min(run_dates), max(run_dates) + timedelta(HORIZON_DAYS)) if run_dates else ()
    )
    measured_df = readings.select(
        readings.read_reading_log(spark, data_folder), [MIX], MEASURED, *period
    )
    return reading_log.current(measured_df, [TARGET]).select(
        "item_id", "time", col(TARGET).alias("actual")
    )


def get_latest_forecasts(archive: ForecastArchive) -> DataFrame:
    """Return the latest published forecast per series and hour, with its file name and the previous forecast's mean."""
    path_name = expr("split_part(_metadata.file_path, '/', -2)")
    predictions_df = archive.read_fixed_paths(PREDICTION).withColumn(
        "path_name", path_name
    )
    hour_window = Window.partitionBy("item_id", "time").orderBy("forecast_date")
    versions_df = predictions_df.select(
        "*",
        count("*").over(hour_window).alias("n_forecasts"),
        lag("mean").over(hour_window).alias("previous_mean"),
        lead("forecast_date").over(hour_window).alias("superseded_on"),
    )
    return versions_df.where("superseded_on IS NULL").select(
        "item_id",
        "time",
        "forecast_date",
        "path_name",
        "n_forecasts",
        *FORECAST_COLUMNS,
        "previous_mean",
    )


def publish_bundles(
    archive: ForecastArchive,
    input_summaries: Mapping[date, dict | None],
    forecasts_df: DataFrame,
    hourly_df: DataFrame,
) -> None:
    """Publish one bundle of forecasts and inputs per run date. ``input_summaries`` describes each date's landed data."""
    inputs_df = hourly_df.withColumnRenamed("run_date", "forecast_date")
    datasets = {
        name: inputs_df.where(col("dataset") == name)
        for name in (RUNUP_DATA, PRODUCTION_FORECAST)
    }
    forecasts_df = forecasts_df.withColumn(
        "forecast_date", to_date(add_hours("time", 1 - col("step")))
    )
    datasets[PREDICTION] = (
        stage(forecasts_df, "forecasts") if len(input_summaries) > 1 else forecasts_df
    )
    for run_date, summary in input_summaries.items():
        date_filter = col("forecast_date") == run_date
        archive.publish(
            run_date,
            {name: df.where(date_filter) for name, df in datasets.items()},
            summary,
        )
        logger.info("Published the forecast of %s", run_date)


def load_daily_forecaster(spark: SparkSession, model_folder: str) -> Forecaster:
    """Load the stored forecaster and validate that its target and horizon match the daily job's."""
    forecaster = Forecaster.load(ModelStore(spark, model_folder))
    if (forecaster.spec.target, forecaster.spec.horizon) != (TARGET, HORIZON):
        raise ValueError(
            f"The daily job publishes a week of {TARGET}, but the model is fitted for {forecaster.spec}"
        )
    return forecaster


def prepare_runs(
    spark: SparkSession,
    data_folder: str,
    run_dates: Sequence[date],
    spec: ForecastSpec,
    reports: Reports,
    weather_from: WeatherChoice,
) -> tuple[DataFrame, Panel]:
    """Return the hourly inputs of all runs on the given dates and a panel of the ready runs. Report skipped runs."""
    inputs = DailyInputs.read(spark, data_folder, run_dates, reports, weather_from)
    hourly_df = stage(inputs.hours(), "daily-inputs")
    inputs.weather.report(hourly_df, reports)
    reports.write(
        skipped_series=inputs.readiness(hourly_df)
        .where("NOT ready")
        .select(*RUN_KEYS, "reason")
    )
    return hourly_df, build_panel_at_origin(
        hourly_df.join(reports["skipped_series"], RUN_KEYS, "left_anti"),
        origin(),
        RUN_KEYS,
        spec,
    )


def _with_weather_choice(
    input_summaries: Mapping[date, dict], weather_from: WeatherChoice
) -> dict[date, dict]:
    """Add the weather source to each summary, so a backfill with a different source republishes every date."""
    return {
        run_date: {**summary, "weather_from": str(weather_from)}
        for run_date, summary in input_summaries.items()
    }


def _forecast_and_publish(
    spark: SparkSession,
    data_folder: str,
    input_summaries: Mapping[date, dict],
    forecaster: Forecaster,
    archive: ForecastArchive,
    reports: Reports,
    weather_from: WeatherChoice,
) -> None:
    hourly_df, panel = prepare_runs(
        spark,
        data_folder,
        list(input_summaries),
        forecaster.spec,
        reports,
        weather_from,
    )
    publish_bundles(
        archive, input_summaries, forecaster.predict_from_forecasts(panel), hourly_df
    )
