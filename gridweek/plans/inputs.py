"""Load the inputs of daily runs: the run-up (measured lookback window), the production forecast and the weather.

Every time window is derived from the row's own ``run_date``, so a single pass handles any number of run dates
and each date's run-up ends exactly where its forecast begins.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, when

from gridweek.functions.clock import add_hours, start_of_day, is_in_day_window
from gridweek.functions.codes import ALL_SOURCES, FORECAST, MEASURED, PRODUCTION_SOURCES
from gridweek.functions.columns import to_aliased_columns
from gridweek.functions.covariates import with_covariates
from gridweek.operators.align import pivot_sources
from gridweek.plans.run_weather import (
    NEAREST_CELL,
    OWN_PACK,
    RUN_KEYS,
    PerSeriesWeather,
    Place,
    RunWeather,
    NearestCellWeather,
    WeatherChoice,
)
from gridweek.settings import HORIZON, HORIZON_DAYS, LOOKBACK_DAYS, TARGET
from gridweek.sources import pages, weather
from gridweek.sources.tables import read_table, spread
from gridweek.storage.bundles import PRODUCTION_FORECAST, RUNUP_DATA
from gridweek.storage.reports import Reports
from gridweek.storage.workspace import concurrently, stage

# Sources requested by a daily run, keyed by classification.
_REQUESTED_SOURCES = {MEASURED: ALL_SOURCES, FORECAST: PRODUCTION_SOURCES}


@dataclass(frozen=True)
class LandedFeed:
    """Parsed feed pages, and the pages still missing from each request."""

    parsed: DataFrame
    missing: DataFrame

    @classmethod
    def read(cls, raw_pages_df: DataFrame, reports: Reports) -> Self:
        """Parse and materialize the landed pages, and report rejected and missing pages."""
        parsed_df = stage(pages.parse_pages(spread(raw_pages_df)), "pages")
        reports.write(
            rejected_pages=pages.rejected(parsed_df),
            missing_pages=pages.missing_pages(pages.get_page_attempts(parsed_df)),
        )
        return cls(parsed_df, reports["missing_pages"])

    def hours(self) -> DataFrame:
        """Pivot the sources to one row per run and hour, covering 28 measured days followed by 7 forecast days.

        A run-up or forecast with a missing page is dropped entirely. Otherwise the missing page would be
        treated as a gap in the data and filled.
        """
        is_measured = col("classification") == MEASURED
        in_window = when(
            is_measured, is_in_day_window("time", "run_date", LOOKBACK_DAYS, 0)
        ).otherwise(is_in_day_window("time", "run_date", 0, HORIZON_DAYS))
        records_df = pages.accepted(self.parsed.where(is_requested())).where(in_window)
        hourly_df = pivot_sources(
            records_df,
            ALL_SOURCES,
            order=["page_id", "member_no"],
            keys=[*RUN_KEYS, "time"],
        )
        hourly_df = hourly_df.withColumn(
            "dataset", _dataset_label(col("time") < start_of_day("run_date"))
        )
        incomplete_df = self.missing.where(is_requested()).select(
            *RUN_KEYS, _dataset_label(is_measured).alias("dataset")
        )
        return hourly_df.join(incomplete_df, [*RUN_KEYS, "dataset"], "left_anti")


def is_requested(classifications: Collection[int] = (MEASURED, FORECAST)) -> Column:
    """Return a predicate matching pages of the sources that a daily run requests."""
    condition = lit(False)
    for classification in classifications:
        sources = _REQUESTED_SOURCES[classification]
        condition |= (col("classification") == classification) & col(
            "source_name"
        ).isin(*sources)
    return condition


def read_landed_pages(
    spark: SparkSession, folder: str, run_dates: Collection[date] | None = None
) -> DataFrame:
    """Read the raw API pages, optionally filtered by run date."""
    return _filter_run_dates(read_table(spark, folder, "api_pages"), run_dates)


def summarize_arrivals(
    spark: SparkSession, folder: str, run_dates: Collection[date] | None = None
) -> dict[date, dict]:
    """Return the page count, weather pack count and latest fetch time for each run date with at least one page."""
    pages_df, packs_df = (
        read_table(spark, folder, table).select(
            "run_date", "fetched_at", lit(table).alias("table")
        )
        for table in ("api_pages", "weather_packs")
    )
    counts_df = (
        _filter_run_dates(pages_df.union(packs_df), run_dates)
        .groupBy("run_date")
        .agg(
            *to_aliased_columns(
                n_pages="count_if(table = 'api_pages')",
                n_packs="count_if(table = 'weather_packs')",
                last_fetched_at="string(max(fetched_at))",
            )
        )
    )
    rows = (row.asDict() for row in counts_df.where("n_pages > 0").collect())
    return {row.pop("run_date"): row for row in rows}


def read_model_temperatures(
    spark: SparkSession,
    folder: str,
    run_dates: Collection[date] | None,
    reports: Reports,
    model: str = weather.DEFAULT_MODEL,
    variable: str = weather.DEFAULT_VARIABLE,
) -> DataFrame:
    """Read the weather model's hourly temperatures for the given run dates, and report invalid packs."""
    return weather.get_temperature_windows(
        _read_weather_packs(spark, folder, run_dates, reports, model, variable)
    )


def load_run_weather(
    spark: SparkSession,
    folder: str,
    run_dates: Collection[date] | None,
    reports: Reports,
    weather_from: WeatherChoice,
) -> RunWeather:
    """Load weather for the given run dates from each series' own pack, its nearest cell, or one fixed location."""
    if weather_from == OWN_PACK:
        return PerSeriesWeather(
            read_model_temperatures(spark, folder, run_dates, reports)
        )
    if weather_from != NEAREST_CELL and not isinstance(weather_from, Place):
        raise ValueError(
            f"Weather comes from {OWN_PACK!r}, {NEAREST_CELL!r} or a Place, not from {weather_from!r}"
        )
    packs_df = _read_weather_packs(spark, folder, run_dates, reports)
    if isinstance(weather_from, Place):
        return NearestCellWeather.near(weather_from, packs_df)
    return NearestCellWeather.near_each(
        read_table(spark, folder, "grid_points"), packs_df
    )


@dataclass(frozen=True)
class DailyInputs:
    """The landed feed and weather data for a set of run dates."""

    feed: LandedFeed
    weather: RunWeather

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        run_dates: Collection[date] | None,
        reports: Reports,
        weather_from: WeatherChoice = OWN_PACK,
    ) -> Self:
        feed, run_weather = concurrently(
            spark,
            lambda: LandedFeed.read(
                read_landed_pages(spark, folder, run_dates), reports
            ),
            lambda: load_run_weather(spark, folder, run_dates, reports, weather_from),
        )
        return cls(feed, run_weather)

    def hours(self) -> DataFrame:
        """Return the run-up and production forecast rows, labeled by ``dataset``, with weather and covariates."""
        return with_covariates(self.weather.joined(self.feed.hours()))

    def readiness(self, hourly_df: DataFrame) -> DataFrame:
        """Return completeness counts and a ``ready`` flag per series and run date, with a ``reason`` if not ready."""
        in_runup = col("dataset") == RUNUP_DATA
        count_dfs = [
            self.feed.missing.groupBy(RUN_KEYS).agg(
                F.sum("n_pages").alias("pages_missing")
            ),
            hourly_df.groupBy(RUN_KEYS).agg(
                count_if(in_runup).alias("runup_hours"),
                count(TARGET).alias("factor_hours"),
                count_if(~in_runup).alias("horizon_hours"),
                count_if(col("time") == origin()).alias("origin_hours"),
            ),
        ]
        runs_df = pages.get_page_attempts(self.feed.parsed).select(RUN_KEYS).distinct()
        for count_df in count_dfs:
            runs_df = runs_df.join(count_df, RUN_KEYS, "left")
        runs_df = self.weather.counted(runs_df)
        failed_check = (
            when(col("factor_hours") == 0, "no emission factor in the run-up")
            .when(col("origin_hours") == 0, "the run-up ends early")
            .when(
                col("horizon_hours") != HORIZON,
                "the production forecast does not cover the week",
            )
        )
        reason = concat(
            failed_check,
            when(col("pages_missing") > 0, " (pages are missing)").otherwise(""),
        )
        return (
            runs_df.fillna(0)
            .withColumns({"ready": failed_check.isNull(), "reason": reason})
            .drop("origin_hours")
        )


def origin() -> Column:
    """Return the forecast origin: the last measured hour, one hour before the start of ``run_date``."""
    return add_hours(start_of_day("run_date"), -1)


def _read_weather_packs(
    spark: SparkSession,
    folder: str,
    run_dates: Collection[date] | None,
    reports: Reports,
    *filter_args: str,
) -> DataFrame:
    packs_df = weather.filter_by_variable(
        _filter_run_dates(read_table(spark, folder, "weather_packs"), run_dates),
        *filter_args,
    )
    reports.write(rejected_packs=weather.rejected(packs_df))
    return packs_df


def _dataset_label(is_measured: Column) -> Column:
    return when(is_measured, RUNUP_DATA).otherwise(PRODUCTION_FORECAST)


def _filter_run_dates(df: DataFrame, run_dates: Collection[date] | None) -> DataFrame:
    return df if run_dates is None else df.where(col("run_date").isin(*run_dates))
