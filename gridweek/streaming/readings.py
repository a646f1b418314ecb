"""Streaming jobs that consume the ``grid_readings`` log."""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lag, to_date, when

from gridweek.functions import codes
from gridweek.functions.clock import add_hours
from gridweek.functions.columns import to_aliased_columns
from gridweek.functions.covariates import with_covariates
from gridweek.operators.align import pivot_sources
from gridweek.operators.latest import get_latest_records
from gridweek.operators.profiles import emission_aggregates
from gridweek.operators.sizing import repartition_for_aggregation
from gridweek.sources import readings
from gridweek.sources.readings import DELIVERY_ORDER
from gridweek.storage.derived_table import DerivedTable
from gridweek.storage.merged_table import MergeOnReadTable
from gridweek.streaming.job import StreamJob

# Deliveries are daily, so a feed is considered down only after a gap of more than a day and a half.
SESSION_GAP_HOURS = 36


class CurrentReadings(StreamJob):
    """Maintains the latest record for each reading, along with its first arrival time."""

    source = "grid_readings"
    keys: Sequence[str] = (
        "item_id",
        "type_code",
        "granularity",
        "granularitytimezone",
        "classification",
        "activity",
        "validfrom",
    )
    values: Sequence[str] = ("volume", "emissionfactor")

    @cached_property
    def current(self) -> MergeOnReadTable:
        return self.table("readings", self.by_day("to_date(validfrom)"), self._latest)

    def wanted(self, log_df: DataFrame) -> DataFrame:
        return log_df

    def select(self, rows: DataFrame) -> DataFrame:
        first_landed_at = col("landed_at").alias("first_landed_at")
        return self.wanted(rows).select(
            *self.keys, "reading_id", "landed_at", *self.values, first_landed_at
        )

    def merge_batch(self, batch_df: DataFrame) -> None:
        self.current.merge(batch_df)

    def result(self) -> DataFrame:
        return self.current.read()

    def _latest(self, df: DataFrame) -> DataFrame:
        df = repartition_for_aggregation(df, self.keys)
        return get_latest_records(
            df, self.keys, DELIVERY_ORDER, first_landed_at=F.min("first_landed_at")
        )


class DerivedReadingsJob(CurrentReadings):
    """Also maintains a derived table with one row per group of current readings, keyed by ``groups``."""

    groups: Mapping[str, str] = {"item_id": "item_id", "time": "validfrom"}
    derived_day = "to_date(time)"

    @cached_property
    def derived(self) -> DerivedTable:
        return self.result_table(
            self.by_day(self.derived_day), self.current, self.groups, self._derive_named
        )

    @abstractmethod
    def derive(self, current_df: DataFrame) -> DataFrame:
        """Compute the result for complete groups of current readings, which include ``time`` and ``source_name``."""

    def merge_batch(self, batch_df: DataFrame) -> None:
        self.derived.follow(self.current.merge(batch_df))

    def result(self) -> DataFrame:
        return self.derived.read()

    def _derive_named(self, current_df: DataFrame) -> DataFrame:
        renamed_df = current_df.withColumnRenamed("validfrom", "time")
        return self.derive(
            renamed_df.withColumn("source_name", codes.source_name("type_code"))
        )


class GreenVolume(DerivedReadingsJob):
    """Maintains the green volume covariate for each hour with solar, onshore wind and offshore wind readings."""

    keys = ("item_id", "type_code", "validfrom")
    values = ("volume",)

    def wanted(self, log_df: DataFrame) -> DataFrame:
        return readings.select(log_df, codes.PRODUCTION_SOURCES)

    def derive(self, current_df: DataFrame) -> DataFrame:
        sources = codes.PRODUCTION_SOURCES
        hourly_df = pivot_sources(
            current_df,
            sources,
            DELIVERY_ORDER,
            n_sources=count("*"),
            complete_at=F.max("first_landed_at"),
        )
        complete_df = with_covariates(hourly_df.where(col("n_sources") == len(sources)))
        return complete_df.select(
            "item_id", "time", "volume_wind", "volume_green", "weekend", "complete_at"
        )


class DailyFactor(DerivedReadingsJob):
    """Maintains daily production, emissions and the volume-weighted emission factor."""

    keys = ("item_id", "type_code", "validfrom")
    groups = {"item_id": "item_id", "reading_day": "to_date(validfrom)"}
    derived_day = "reading_day"

    def wanted(self, log_df: DataFrame) -> DataFrame:
        return readings.select(log_df, [codes.MIX])

    def derive(self, current_df: DataFrame) -> DataFrame:
        return (
            current_df.where("volume > 0 AND emissionfactor IS NOT NULL")
            .groupBy("item_id", to_date("time").alias("reading_day"))
            .agg(*emission_aggregates("volume"))
            .withColumn("weighted_factor", col("co2_kg") / col("total_kwh"))
        )


class ForecastErrors(DerivedReadingsJob):
    """Matches each measured production volume with the latest forecast issued before that hour."""

    keys = ("item_id", "type_code", "classification", "validfrom")
    values = ("volume",)
    groups = {"item_id": "item_id", "type_code": "type_code", "time": "validfrom"}

    def wanted(self, log_df: DataFrame) -> DataFrame:
        production_df = readings.select(
            log_df, codes.PRODUCTION_SOURCES, classification=None
        )
        is_prior_forecast = (col("classification") == codes.FORECAST) & (
            col("landed_at") < col("validfrom")
        )
        return production_df.where(
            is_prior_forecast | (col("classification") == codes.MEASURED)
        )

    def derive(self, current_df: DataFrame) -> DataFrame:
        is_forecast = col("classification") == codes.FORECAST
        pairs_df = current_df.groupBy(*self.groups).agg(
            F.max(when(is_forecast, col("landed_at"))).alias("issued_at"),
            F.max(when(is_forecast, col("volume"))).alias("forecast_volume"),
            F.max(when(~is_forecast, col("volume"))).alias("actual_volume"),
            (bool_or(is_forecast) & bool_or(~is_forecast)).alias("matched"),
        )
        error = col("forecast_volume") - col("actual_volume")
        return (
            pairs_df.where("matched").drop("matched").withColumn("volume_error", error)
        )

    def result(self) -> DataFrame:
        errors_df = self.derived.read().withColumn(
            "type_code", codes.source_name("type_code")
        )
        return errors_df.withColumnRenamed("type_code", "source_name")


class FeedOutages(StreamJob):
    """Sessionizes each source's deliveries; the gaps between sessions are the outages.

    A day is shorter than the session gap, so all of a day's deliveries belong to the same session.
    Sessions can therefore be built from one aggregate row per day, regardless of polling frequency.
    """

    source = "grid_readings"
    _FEED = ("item_id", "type_code")

    @cached_property
    def deliveries(self) -> MergeOnReadTable:
        keys = [*self._FEED, "landed_at"]
        partition_by = self.by_day("to_date(landed_at)")
        return self.table(
            "deliveries",
            partition_by,
            lambda df: get_latest_records(df, keys, ["validfrom"]),
        )

    @cached_property
    def days(self) -> DerivedTable:
        group_keys = {
            "item_id": "item_id",
            "type_code": "type_code",
            "session": "to_date(landed_at)",
        }
        return self.result_table(
            self.by_day("session"), self.deliveries, group_keys, self._daily_sessions
        )

    def select(self, rows: DataFrame) -> DataFrame:
        return readings.select(rows, sources=None).select(
            *self._FEED, "landed_at", "validfrom"
        )

    def merge_batch(self, batch_df: DataFrame) -> None:
        self.days.follow(self.deliveries.merge(batch_df))

    def result(self) -> DataFrame:
        feed_window = Window.partitionBy(*self._FEED).orderBy("session_start")
        is_new_session = col("session_start") > add_hours(
            lag("session_end").over(feed_window), SESSION_GAP_HOURS
        )
        daily_df = self.days.read().withColumn("resumed", is_new_session)
        return self._join_up(
            daily_df.withColumn("session", count_if("resumed").over(feed_window))
        ).drop("session")

    def _daily_sessions(self, deliveries_df: DataFrame) -> DataFrame:
        session_columns = to_aliased_columns(
            session_start="landed_at",
            session_end="landed_at",
            n_deliveries="1L",
            newest_validfrom="validfrom",
        )
        return self._join_up(
            deliveries_df.select(
                *self._FEED, *session_columns, to_date("landed_at").alias("session")
            )
        )

    def _join_up(self, partial_sessions_df: DataFrame) -> DataFrame:
        """Aggregate partial sessions into one row per feed and ``session`` key."""
        aggregates = to_aliased_columns(
            session_start="min(session_start)",
            session_end="max(session_end)",
            n_deliveries="sum(n_deliveries)",
            newest_validfrom="max(newest_validfrom)",
        )
        return partial_sessions_df.groupBy(*self._FEED, "session").agg(*aggregates)
