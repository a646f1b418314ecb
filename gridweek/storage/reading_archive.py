"""Deduplicated archive of the reading log, partitioned by day so that a daily run scans only the days it needs."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructType

from gridweek.sources.tables import SCHEMAS
from gridweek.storage.paths import Location
from gridweek.storage.versions import (
    begin_version,
    commit_version,
    get_current_version,
    version_number,
)

READING_DAY = "reading_day"

_EPOCH = date(1970, 1, 1)


class ReadingArchive:
    """A folder with one writer. A load adds ``days/load_no=<n>/reading_day=<date>`` and rewrites nothing.

    It counts once its manifest in ``loads`` is there. That lists the folders of every day, so neither a reader
    nor a load has to list the archive, and what a stopped load left behind is never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._loads = Location(spark, folder) / "loads"
        self._days = Location(spark, folder) / "days"

    def exists(self) -> bool:
        return get_current_version(self._loads) is not None

    def add(self, log_df: DataFrame) -> int:
        """Append the readings with a new id, keeping all their columns unchanged, and return the load number.

        Rows with the same id are duplicates and therefore fall on the same day, so existing ids are read only
        from the days present in this load. Repeating a load changes no rows.
        """
        readings_df = log_df.select(*StructType.fromDDL(SCHEMAS["grid_readings"]).names)
        readings_df = readings_df.withColumn(READING_DAY, to_date("validfrom"))
        affected_days = dict(
            readings_df.selectExpr(
                f"string({READING_DAY})", f"unix_date({READING_DAY})"
            )
            .distinct()
            .collect()
        )
        days = self._stored_days()
        existing_ids_df = self._scan(
            days, set(affected_days.values()).__contains__
        ).select("reading_id")
        new_df = readings_df.dropDuplicates(["reading_id"]).join(
            existing_ids_df.hint("merge"), "reading_id", "left_anti"
        )

        version_folder = begin_version(self._loads)
        load_no = version_number(version_folder)
        folder = self._days / f"load_no={load_no}"
        # Rebalance to avoid small files for small days and to split large days across many tasks.
        sorted_df = new_df.hint("rebalance", READING_DAY).sortWithinPartitions(
            READING_DAY, "classification", "type_code"
        )
        sorted_df.write.partitionBy(READING_DAY).parquet(folder.path)
        for day in (name.partition("=")[2] for name in folder.names(f"{READING_DAY}=")):
            days.setdefault(day, {"epoch_day": affected_days[day], "loads": []})[
                "loads"
            ].append(load_no)
        commit_version(version_folder, {"days": days})
        return load_no

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the days from ``start`` (inclusive) to ``end`` (exclusive), with ``load_no`` and ``reading_day``."""

        def is_in_range(epoch_day: int) -> bool:
            return (start is None or epoch_day >= (start - _EPOCH).days) and (
                end is None or epoch_day < (end - _EPOCH).days
            )

        return self._scan(self._stored_days(), is_in_range)

    def _stored_days(self) -> dict[str, dict]:
        version = get_current_version(self._loads)
        return version.manifest["days"] if version else {}

    def _scan(
        self, days: dict[str, dict], day_filter: Callable[[int], bool]
    ) -> DataFrame:
        partitions = (
            (day, load_no)
            for day, entry in days.items()
            if day_filter(entry["epoch_day"])
            for load_no in entry["loads"]
        )
        paths = [
            (self._days / f"load_no={load_no}" / f"{READING_DAY}={day}").path
            for day, load_no in partitions
        ]
        reader = self._spark.read.schema(
            f"{SCHEMAS['grid_readings']}, load_no int, {READING_DAY} date"
        )
        return (
            reader.option("basePath", self._days.path) if paths else reader
        ).parquet(*paths)
