"""Published forecast bundles: the prediction and its two input datasets for each forecast date, stored as CSV."""

import re
from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridweek.settings import DECILES, MEASURES
from gridweek.storage.paths import Location
from gridweek.storage.plain_files import for_each_file
from gridweek.storage.task_files import ExecutorFolder
from gridweek.storage.versions import (
    Version,
    begin_version,
    commit_version,
    get_current_version,
)
from gridweek.storage.workspace import concurrently

# Published names of the three datasets.
PREDICTION = "prediction"
RUNUP_DATA = "runup_data"
PRODUCTION_FORECAST = "ned_forecast"

_KEY_COLUMNS = {"item_id": "bigint", "time": "timestamp_ntz", "forecast_date": "date"}
_INPUT_COLUMNS = {
    **_KEY_COLUMNS,
    **dict.fromkeys(MEASURES, "double"),
    "weekend": "boolean",
    "volume_wind": "double",
    "volume_green": "double",
}
DATASETS = {
    PREDICTION: {**_KEY_COLUMNS, **dict.fromkeys(("mean", *DECILES), "double")},
    RUNUP_DATA: _INPUT_COLUMNS,
    PRODUCTION_FORECAST: _INPUT_COLUMNS,
}
CSV_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}

_DATE_PREFIX = "forecast-"
_COPIED = "_COPIED_TO_FIXED_PATHS"


def dataset_file_name(dataset: str, forecast_date: date) -> str:
    return f"{dataset}_{forecast_date.isoformat()}.csv"


def get_dataset_schema(dataset: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in DATASETS[dataset].items())


class ForecastArchive:
    """An output folder with a single writer per date. Each run writes its bundle to ``forecast-<date>/version-<n>``.

    A version is committed atomically by writing its manifest. This avoids folder renames, which object stores
    implement as copies. Versions are immutable, so ``read`` returns a complete bundle even if a run is interrupted.

    After the commit, the datasets are copied to the fixed paths ``<dataset>_<date>.csv`` for plain CSV readers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        """Require an existing folder, so that forecasts are not silently written to a mistyped or unmounted path."""
        self._spark = spark
        self._root = Location(spark, folder).require_folder("output")

    def publish(
        self,
        forecast_date: date,
        datasets: Mapping[str, DataFrame],
        inputs: Mapping | None = None,
    ) -> None:
        """Write and commit a date's bundle, then copy it to the fixed paths. ``inputs`` records its lineage."""
        version_folder = begin_version(self._date_folder(forecast_date))

        def write_dataset(name: str) -> None:
            datasets[name].select(*DATASETS[name]).write.options(**CSV_OPTIONS).csv(
                (version_folder / name).path, header=True
            )

        concurrently(self._spark, *(partial(write_dataset, name) for name in DATASETS))
        commit_version(
            version_folder,
            {
                "forecast_date": forecast_date.isoformat(),
                "datasets": DATASETS,
                "inputs": inputs,
            },
        )
        self._copy_out(forecast_date, version_folder)

    def finish_stopped_runs(self) -> list[date]:
        """Finish copying bundles from runs interrupted after commit, without recomputing them. Return their dates."""
        pending_folders = {
            day: version.folder
            for day, version in self._runs().items()
            if not (version.folder / _COPIED).exists()
        }
        for day, folder in pending_folders.items():
            self._copy_out(day, folder)
        return list(pending_folders)

    def dates(self) -> list[date]:
        """Return the dates that have a committed bundle."""
        return list(self._runs())

    def inputs_of(self, forecast_date: date) -> Mapping | None:
        """Return the input lineage recorded for a date's bundle, if any."""
        version = get_current_version(self._date_folder(forecast_date))
        return version and version.manifest.get("inputs")

    def read(self, dataset: str, dates: Iterable[date] | None = None) -> DataFrame:
        """Read a dataset from the current bundles, for all or the given dates. Later runs do not affect the snapshot."""
        return self._scan(
            dataset,
            [version.folder / dataset for version in self._runs(dates).values()],
        )

    def read_fixed_paths(self, dataset: str) -> DataFrame:
        """Read a dataset for all dates from the fixed paths, as a plain CSV reader would."""
        return self._scan(
            dataset, [self._root / name for name in self._root.names(f"{dataset}_")]
        )

    def _copy_out(self, forecast_date: date, version: Location) -> None:
        """Copy part files to the fixed paths on the executors, after truncating existing copies to their header.

        The fixed paths may be briefly incomplete, but never mix rows from two runs. No files are deleted,
        and overwritten data remains available in its original version.
        """
        truncations = []
        copies = []
        folder = ExecutorFolder.of(self._root)
        for dataset, columns in DATASETS.items():
            target_name = dataset_file_name(dataset, forecast_date)
            for part_file in (self._root / target_name).names("part-"):
                if not re.fullmatch(r"part-\d+\.csv", part_file):
                    raise FileExistsError(
                        f"{target_name}/{part_file} in {self._root.path} is no copy that this archive made"
                    )
                truncations.append(
                    {
                        "name": f"{target_name}/{part_file}",
                        "content": (",".join(columns) + "\n").encode(),
                    }
                )
            for index, part_file in enumerate((version / dataset).names("part-")):
                source_path = f"{self._date_folder(forecast_date).name}/{version.name}/{dataset}/{part_file}"
                copies.append(
                    {
                        "source": source_path,
                        "name": f"{target_name}/part-{index:05d}.csv",
                    }
                )
        for files, action in ((truncations, folder.put), (copies, folder.copy)):
            if files:
                for_each_file(
                    self._spark.createDataFrame(pa.Table.from_pylist(files)), action
                )
        (version / _COPIED).claim()

    def _scan(self, dataset: str, folders: Iterable[Location]) -> DataFrame:
        reader = self._spark.read.schema(get_dataset_schema(dataset)).options(
            **CSV_OPTIONS, enforceSchema=False
        )
        return reader.csv(
            [folder.path for folder in folders], header=True, mode="FAILFAST"
        )

    def _runs(self, dates: Iterable[date] | None = None) -> dict[date, Version]:
        all_dates = (
            date.fromisoformat(name.removeprefix(_DATE_PREFIX))
            for name in self._root.names(_DATE_PREFIX)
        )
        versions = {
            day: get_current_version(self._date_folder(day))
            for day in (all_dates if dates is None else dates)
        }
        return {day: version for day, version in versions.items() if version}

    def _date_folder(self, forecast_date: date) -> Location:
        return self._root / f"{_DATE_PREFIX}{forecast_date.isoformat()}"
