"""Reports of a run's rejected records and failures. Invalid input never fails a job and is never dropped silently."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridweek.storage.workspace import concurrently, create_unique_folder, write_table

logger = logging.getLogger(__name__)


class Reports:
    """Stores one run's reports in a dedicated folder, as Parquet tables with a ``reason`` column."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        """Create a new report folder under ``parent``, which defaults to the cluster's shared folder."""
        self._spark = spark
        self._written: dict[str, DataFrame] = {}
        self.folder = create_unique_folder(spark, "reports", parent)

    def write(self, **reports: DataFrame) -> None:
        """Write each report to a table named after its keyword argument."""
        write_actions = (
            partial(write_table, df, self.folder / name) for name, df in reports.items()
        )
        self._written.update(zip(reports, concurrently(self._spark, *write_actions)))
        logger.info("Wrote %s to %s", ", ".join(reports), self.folder.path)

    def __getitem__(self, name: str) -> DataFrame:
        """Return a report written by this run, backed by its Parquet table."""
        return self._written[name]
