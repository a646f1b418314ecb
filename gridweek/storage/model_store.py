"""Versioned storage for fitted models and their training settings."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridweek.settings import WEEK_AHEAD, ForecastSpec
from gridweek.storage.paths import Location
from gridweek.storage.versions import (
    Version,
    begin_version,
    commit_version,
    get_current_version,
)


class ModelStore:
    """A versioned model folder. Saving adds a version; loading returns the latest committed version."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = Location(spark, folder)

    def exists(self) -> bool:
        return get_current_version(self._root) is not None

    @contextmanager
    def saving(self, kind: str, spec: ForecastSpec = WEEK_AHEAD) -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block exits without an exception."""
        pending_version = Version(
            begin_version(self._root), {"kind": kind, "settings": spec.to_settings()}
        )
        yield pending_version
        commit_version(pending_version.folder, pending_version.manifest)

    def open(self, kind: str) -> Version:
        """Return the current version, validating that its model type matches ``kind``."""
        version = get_current_version(self._root)
        if version is None:
            raise FileNotFoundError(f"No complete model is stored in {self._root.path}")
        if version.manifest["kind"] != kind:
            raise ValueError(
                f"{self._root.path} holds a {version.manifest['kind']} model, not a {kind} model"
            )
        return version

    def save_table(
        self, kind: str, parameters_df: DataFrame, spec: ForecastSpec = WEEK_AHEAD
    ) -> None:
        """Save a model that consists of a single parameter table."""
        with self.saving(kind, spec) as version:
            version.write_table("parameters", parameters_df)

    def load_table(
        self, kind: str, spec: ForecastSpec = WEEK_AHEAD, name: str = "parameters"
    ) -> DataFrame:
        """Load a model table, validating that the model was fitted with ``spec``."""
        version = self.open(kind)
        if load_forecast_spec(version) != spec:
            raise ValueError(
                f"The model in {self._root.path} was fitted for {load_forecast_spec(version)}"
            )
        return version.read_table(name)


def load_forecast_spec(version: Version) -> ForecastSpec:
    return ForecastSpec.from_settings(version.manifest["settings"])
