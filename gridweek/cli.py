"""Forecast the emission factor of electricity a week ahead, for many grid regions."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from gridweek.functions.clock import is_in_period
from gridweek.models.catalog import DEFAULT_CANDIDATES, MODEL_TYPES
from gridweek.models.running_regression import IncrementalRegression
from gridweek.plans import band_calibration, handover, prediction, restore, training
from gridweek.plans.run_weather import NEAREST_CELL, OWN_PACK, Place, WeatherChoice
from gridweek.session import build_session
from gridweek.settings import HORIZON, KNOWN_COVARIATES, TARGET, ForecastSpec
from gridweek.sources.series import measured_hours
from gridweek.sources.tables import read_raw_table
from gridweek.storage.model_store import ModelStore
from gridweek.storage.reading_archive import ReadingArchive
from gridweek.storage.reports import Reports
from gridweek.streaming.forecasts import RollingForecast
from gridweek.streaming.pages import PageIngest
from gridweek.streaming.readings import (
    CurrentReadings,
    DailyFactor,
    FeedOutages,
    ForecastErrors,
    GreenVolume,
)

_STREAMING_JOBS = {
    "pages": PageIngest,
    "readings": CurrentReadings,
    "green-volume": GreenVolume,
    "daily-factor": DailyFactor,
    "forecast-errors": ForecastErrors,
    "outages": FeedOutages,
    "rolling-forecast": RollingForecast,
}

_FOLDER_HELP = {
    "training": "the downloaded energy and station files",
    "data": "the landed tables",
    "model": "where the forecaster is stored",
    "output": "where forecasts are published; it must exist",
    "export": "where each series gets its plain files; it must exist",
    "archive": "where the reading log is kept by day",
    "result": "a new folder for the resulting Parquet table",
    "state": "where the job keeps its tables and its checkpoint",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the command line names."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gridweek").setLevel(logging.INFO)
    options.job(SparkSession.getActiveSession() or build_session(), options)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a forecaster on downloaded files, store it, and print its leaderboard."""
    reports = Reports(spark, options.report_folder)
    folders = (options.training_folder, options.model_folder)
    spec = ForecastSpec(
        options.target, options.horizon, tuple(options.known), tuple(options.past)
    )
    training.train(
        spark, *folders, reports, options.exclude, options.candidates, spec
    ).orderBy("model_rank").show()


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forecast the held-out last week of the training files with the stored forecaster."""
    frame = training.training_frame(
        spark, options.training_folder, Reports(spark, options.report_folder)
    )
    training.predict_holdout(
        frame, ModelStore(spark, options.model_folder)
    ).write.parquet(options.result_folder)


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the forecast of one run date."""
    reports = Reports(spark, options.report_folder)
    folders = (options.model_folder, options.output_folder)
    prediction.predict(
        spark, options.data_folder, options.run_date, *folders, reports, options.weather
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the forecast of every landed run date that has none yet, or for which more has landed since."""
    folders = (
        options.data_folder,
        options.model_folder,
        options.output_folder,
        options.report_folder,
    )
    prediction.backfill(spark, *folders, weather_from=options.weather)


def _calibrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Have the stored forecaster widen its bands by how far the logged production forecasts of some days missed."""
    errors = band_calibration.calibrate(
        spark, options.data_folder, options.model_folder, options.start, options.end
    )
    for covariate, (first_day, per_day) in errors.growth.items():
        print(
            f"{covariate}: {first_day:.1%} on the first day, and {per_day:.1%} more on each later one"
        )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Hand each series its published run as three plain CSV files, and print where they are."""
    print(
        handover.export_run(
            spark, options.output_folder, options.run_date, options.export_folder
        )
    )


def _reproduce(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forecast again from exported files and the stored model alone, beside the exported forecast."""
    lines = handover.reproduce_run(
        spark, options.export_folder, options.run_date, options.model_folder
    )
    lines.write.parquet(options.result_folder)


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the measured hours of some days to each series' stored regression."""
    hours = measured_hours(spark, options.data_folder, options.start, options.end)
    history = measured_hours(spark, options.data_folder) if options.correct else None
    IncrementalRegression(spark, options.model_folder).update(
        hours, Reports(spark, options.report_folder), history
    )


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the readings that landed on some days to the archive by day."""
    log = read_raw_table(spark, options.data_folder, "grid_readings")
    ReadingArchive(spark, options.archive_folder).add(
        log.where(is_in_period("landed_at", options.start, options.end))
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the published forecasts against later measurements."""
    prediction.score_published(
        spark, options.data_folder, options.output_folder
    ).write.parquet(options.result_folder)


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the archived downloads back into a new training folder, as plain files."""
    reports = Reports(spark, options.report_folder)
    restore.restore_downloads(
        spark, options.data_folder, options.training_folder, reports
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current while files land."""
    job = _STREAMING_JOBS[options.name](spark, options.state_folder, options.buckets)
    job.start(
        options.data_folder, options.files_per_batch, options.every
    ).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the ready-made queries and write its result."""
    options.query(spark, options.data_folder).write.parquet(options.result_folder)


def _ready_made(name: str) -> Callable:
    topic, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"gridweek.queries.{topic}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"there is no query gridweek.queries.{name}"
        ) from None


def _weather_choice(text: str) -> WeatherChoice:
    return (
        text
        if text in (OWN_PACK, NEAREST_CELL)
        else Place(*map(float, text.split(",")))
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridweek", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *folders: str, reports: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for folder in folders:
            options.add_argument(
                f"--{folder}-folder", required=True, help=_FOLDER_HELP[folder]
            )
        if reports:
            options.add_argument(
                "--report-folder",
                help="for rejected input (default: in spark.checkpoint.dir)",
            )
        return options

    train = command(_train, "training", "model")
    train.add_argument(
        "--candidates",
        nargs="+",
        choices=MODEL_TYPES,
        default=DEFAULT_CANDIDATES,
        help="models to try",
    )
    train.add_argument(
        "--exclude",
        nargs="+",
        default=(),
        metavar="MODEL",
        help="model types to leave out",
    )
    train.add_argument("--target", default=TARGET, help="the column to forecast")
    train.add_argument(
        "--horizon", type=int, default=HORIZON, help="how many hours to forecast"
    )
    train.add_argument(
        "--known",
        nargs="*",
        default=KNOWN_COVARIATES,
        help="covariates that are known in advance",
    )
    train.add_argument(
        "--past",
        nargs="*",
        default=(),
        help="covariates that are only known for the past",
    )
    command(_validate, "training", "model", "result")
    predict = command(_predict, "data", "model", "output")
    for daily in (predict, command(_backfill, "data", "model", "output")):
        choices = f"{OWN_PACK} pack, {NEAREST_CELL} cell, or that nearest to LATITUDE,LONGITUDE for all series"
        daily.add_argument(
            "--weather", type=_weather_choice, default=OWN_PACK, help=choices
        )
    export = command(_export, "output", "export", reports=False)
    for dated in (
        predict,
        export,
        command(_reproduce, "export", "model", "result", reports=False),
    ):
        dated.add_argument(
            "--run-date",
            required=True,
            type=date.fromisoformat,
            help="the first forecast day",
        )
    calibrate = command(_calibrate, "data", "model", reports=False)
    update = command(_update, "data", "model")
    update.add_argument(
        "--correct",
        action="store_true",
        help="count a series anew if the load restates its hours",
    )
    for load in (
        calibrate,
        update,
        command(_archive, "data", "archive", reports=False),
    ):
        load.add_argument(
            "--start", type=date.fromisoformat, help="the first day to read"
        )
        load.add_argument(
            "--end", type=date.fromisoformat, help="the day after the last"
        )
    command(_score, "data", "output", "result", reports=False)
    command(_restore, "data", "training")
    stream = command(_stream, "data", "state", reports=False)
    stream.add_argument("name", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--every", help="keep running and look for files this often, as in '10 minutes'"
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="split a backlog into batches of this many files",
    )
    stream.add_argument(
        "--buckets",
        type=int,
        default=1,
        help="partitions per day; fixed at the first run",
    )
    query = command(_query, "data", "result", reports=False)
    query.add_argument(
        "query", type=_ready_made, help="its module and name, as in quality.gap_report"
    )
    return parser
