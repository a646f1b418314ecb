"""Temperature sources for daily runs: each series' own weather pack, or packs shared between series by location."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_from_unix_date,
    explode,
    lit,
    unix_date,
    when,
)

from gridweek.operators.align import join_model_weather
from gridweek.operators.nearest import (
    LOCATION_COLUMNS,
    has_valid_location,
    find_nearest_sites,
)
from gridweek.operators.sizing import MAX_BROADCAST_ROWS, broadcast_if_small
from gridweek.sources import weather
from gridweek.storage.reports import Reports
from gridweek.storage.workspace import stage

RUN_KEYS = ["item_id", "run_date"]


@dataclass(frozen=True)
class Place:
    """A single location whose weather is used for all series, such as the center of a country."""

    latitude: float
    longitude: float

    def __post_init__(self):
        if not (abs(self.latitude) <= 90 and abs(self.longitude) <= 180):
            raise ValueError(f"{self} is not on the globe")


OWN_PACK, NEAREST_CELL = "own", "nearest"
WeatherChoice = str | Place


class RunWeather(ABC):
    """Weather model temperatures for a set of runs. A run is one series on one run date."""

    @abstractmethod
    def joined(self, hourly_df: DataFrame) -> DataFrame:
        """Add ``air_temperature`` to rows keyed by run and ``time``. No rows are added or removed."""

    @abstractmethod
    def counted(self, runs_df: DataFrame) -> DataFrame:
        """Add ``weather_hours``, the number of hours with a temperature per run, or null if the run has no weather."""

    def report(self, hourly_df: DataFrame, reports: Reports) -> None:
        """Report runs in ``hourly_df`` that could not be matched to a weather cell. Does nothing by default."""


@dataclass(frozen=True)
class PerSeriesWeather(RunWeather):
    """Use the latest weather pack fetched for each series."""

    temperatures: DataFrame

    def joined(self, hourly_df: DataFrame) -> DataFrame:
        return join_model_weather(hourly_df, self.temperatures)

    def counted(self, runs_df: DataFrame) -> DataFrame:
        counts_df = self.temperatures.groupBy(RUN_KEYS).agg(
            count("air_temperature").alias("weather_hours")
        )
        return runs_df.join(counts_df, RUN_KEYS, "left")


@dataclass(frozen=True)
class NearestCellWeather(RunWeather):
    """Use the latest pack of the weather cell nearest to a location, regardless of which series it was fetched for.

    Each pack is exploded once, however many series share it. ``choices`` and ``temperatures`` are broadcast if their
    row counts are small enough, which avoids shuffling the hourly rows. Otherwise the hourly rows are shuffled by
    pack and time, which avoids skew even when all series share one cell.
    """

    keys: list[str]
    places: DataFrame
    choices: DataFrame
    temperatures: DataFrame

    @classmethod
    def near_each(
        cls,
        points_df: DataFrame,
        packs_df: DataFrame,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> Self:
        """Select the cell nearest to the ``latitude`` and ``longitude`` of each ``item_id``."""
        return cls._chosen(
            points_df.select("item_id", *LOCATION_COLUMNS),
            RUN_KEYS,
            packs_df,
            max_broadcast_rows,
        )

    @classmethod
    def near(cls, location: Place, packs_df: DataFrame) -> Self:
        """Select the cell nearest to ``location`` on each run date, and use it for all series."""
        coordinates = (
            lit(float(getattr(location, name))).alias(name) for name in LOCATION_COLUMNS
        )
        location_df = packs_df.sparkSession.range(1, numPartitions=1).select(
            *coordinates
        )
        return cls._chosen(location_df, ["run_date"], packs_df, MAX_BROADCAST_ROWS)

    def joined(self, hourly_df: DataFrame) -> DataFrame:
        """Add ``air_temperature`` along with the matched cell's ``pack_id`` and ``distance_km``."""
        with_cell_df = hourly_df.join(self.choices, self.keys, "left")
        joined_df = with_cell_df.join(self.temperatures, ["pack_id", "time"], "left")
        return joined_df.select(
            *hourly_df.columns, "pack_id", "distance_km", "air_temperature"
        )

    def counted(self, runs_df: DataFrame) -> DataFrame:
        pack_counts_df = self.temperatures.groupBy("pack_id").agg(
            count("air_temperature").alias("weather_hours")
        )
        run_counts_df = self.choices.join(pack_counts_df, "pack_id").select(
            *self.keys, "weather_hours"
        )
        return runs_df.join(run_counts_df, self.keys, "left").select(
            *runs_df.columns, "weather_hours"
        )

    def report(self, hourly_df: DataFrame, reports: Reports) -> None:
        unmatched_df = (
            hourly_df.select(RUN_KEYS)
            .distinct()
            .join(self.choices, self.keys, "left_anti")
        )
        reason = lit("no weather cell")
        if "item_id" in self.keys:
            unmatched_df = unmatched_df.join(self.places, "item_id", "left")
            reason = when(has_valid_location(), reason).otherwise("no valid location")
        reports.write(
            series_without_weather=unmatched_df.select(
                *RUN_KEYS, reason.alias("reason")
            )
        )

    @classmethod
    def _chosen(
        cls,
        locations_df: DataFrame,
        join_keys: list[str],
        packs_df: DataFrame,
        max_broadcast_rows: int,
    ) -> Self:
        hourly_packs_df = weather.filter_hourly_packs(packs_df)
        cells_df = hourly_packs_df.groupBy("run_date", *LOCATION_COLUMNS).agg(
            F.max("pack_id").alias("pack_id")
        )
        run_dates = [
            run_date
            for (run_date,) in packs_df.select(unix_date("run_date"))
            .distinct()
            .collect()
        ]
        run_locations_df = locations_df.withColumn(
            "run_date", explode(lit(run_dates).cast("array<int>"))
        )
        run_locations_df = run_locations_df.withColumn(
            "run_date", date_from_unix_date("run_date")
        )
        nearest_df = run_locations_df.join(
            find_nearest_sites(run_locations_df, cells_df, ["run_date"]),
            ["run_date", *LOCATION_COLUMNS],
        )
        cell_mapping_df = stage(
            nearest_df.select(*join_keys, "site.pack_id", "distance_km"), "cells"
        )
        temperatures_df = weather.get_temperatures_in_window(
            hourly_packs_df.join(cell_mapping_df, "pack_id", "left_semi"), "pack_id"
        )
        lookup_dfs = cell_mapping_df, stage(temperatures_df, "temperatures")
        return cls(
            join_keys,
            locations_df,
            *(
                broadcast_if_small(df, df.count(), max_broadcast_rows)
                for df in lookup_dfs
            ),
        )
