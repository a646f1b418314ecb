"""Align source readings and weather data by hour.

Every shuffle here includes the hour in its key to avoid skew: a series or station that holds much of
the data can be spread over as many tasks as it has hours.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from gridweek.functions.codes import WIDE_COLUMNS
from gridweek.operators.sizing import repartition_for_aggregation
from gridweek.storage.workspace import stage

HOUR = ("item_id", "time")


def pivot_sources(
    readings: DataFrame,
    sources: Sequence[str],
    order: Sequence[str],
    keys: Sequence[str] = HOUR,
    dealt: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Pivot readings to one row per hour, with the columns of each source.

    If a source has duplicate readings for an hour, the greatest by ``order`` is kept, even if its value
    is null; ties are broken by the largest value. Deduplication and pivoting share one aggregation,
    whereas a chain of outer joins would shuffle once per source. The readings are first counted and
    repartitioned to a bounded partition size, unless ``dealt`` indicates that this was already done.
    """
    readings = readings if dealt else repartition_for_aggregation(readings, keys)
    columns = [
        latest_source_value(source, order, field).alias(column)
        for source in sources
        for column, field in WIDE_COLUMNS[source].items()
    ]
    return readings.groupBy(*keys).agg(
        *columns, *(value.alias(name) for name, value in aggregates.items())
    )


def latest_source_value(source: str, order: Sequence[str], field: str) -> Column:
    """Return an aggregate expression that selects ``field`` from the latest ``source`` reading by ``order``."""
    reading = struct(*order, col(field).alias("value"))
    return F.max(when(col("source_name") == source, reading))["value"]


def full_outer_join_sources(readings: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Full outer join the sources on series and hour. Duplicate keys are kept, so their rows fan out.

    Hours without duplicates are pivoted in a single aggregation. Only the few with duplicates go through joins.
    """
    readings = readings.where(col("source_name").isin(*sources))
    source_filters = {source: col("source_name") == source for source in sources}
    pivot_columns = [
        F.max(when(source_filters[source], col(field))).alias(column)
        for source in sources
        for column, field in WIDE_COLUMNS[source].items()
    ]
    n_sources = sum(
        F.max(condition.cast("int")) for condition in source_filters.values()
    )
    pivoted = stage(
        readings.groupBy(*HOUR).agg(
            *pivot_columns, (count("*") > n_sources).alias("repeats")
        ),
        "merged",
    )

    duplicate_hours = pivoted.where("repeats").select(*HOUR)
    duplicate_readings = stage(
        readings.join(duplicate_hours, list(HOUR), "left_semi"), "repeats"
    )
    for source in sources:
        columns = [
            col(field).alias(column) for column, field in WIDE_COLUMNS[source].items()
        ]
        duplicate_hours = duplicate_hours.join(
            duplicate_readings.where(source_filters[source]).select(*HOUR, *columns),
            list(HOUR),
            "left",
        )
    return pivoted.where("NOT repeats").drop("repeats").unionByName(duplicate_hours)


def join_station_weather(
    hours: DataFrame, series_stations: DataFrame, temperatures: DataFrame
) -> DataFrame:
    """Add the ``air_temperature`` observed at each series' station, without adding or dropping rows."""
    with_station = hours.join(series_stations, "item_id", "left")
    # Force a sort-merge join: station rows compress to a byte or two each, so Spark would broadcast millions of them.
    joined = with_station.join(
        temperatures.hint("merge"), ["station_id", "time"], "left"
    )
    return joined.select(*hours.columns, "air_temperature")


def join_model_weather(hours: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Add the weather model's ``air_temperature`` for the same run date."""
    # Force a sort-merge join: Spark estimates unpacked rows at their packed size and would broadcast far too many.
    joined = hours.join(
        temperatures.hint("merge"), ["item_id", "run_date", "time"], "left"
    )
    return joined.select(*hours.columns, "air_temperature")
