"""Export a daily run as three plain CSV files per series, for consumers that do not use Spark."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    format_string,
    from_csv,
    inline,
    lit,
    sort_array,
    struct,
    to_csv,
    when,
)

from gridweek.operators.sizing import repartition_by_row_count
from gridweek.settings import RUNUP
from gridweek.sources.text_files import InlineTextFiles
from gridweek.storage.bundles import (
    CSV_OPTIONS,
    DATASETS,
    dataset_file_name,
    get_dataset_schema,
)
from gridweek.storage.paths import Location
from gridweek.storage.plain_files import find_files, read_files, write_files
from gridweek.storage.versions import begin_version, commit_version, get_current_version
from gridweek.storage.workspace import stage

# Columns whose CSV header uses the feed's original source name.
_HEADER_ALIASES = {
    "volume_land_wind": "volume_land-wind",
    "volume_sea_wind": "volume_sea-wind",
}


class SeriesExport:
    """CSV export for one run date, stored as ``export-<date>/version-<n>/item_id=<id>/<dataset>_<date>.csv``.

    Each export creates a new version, committed only after all its files are written, so stale series from an
    earlier export never appear in a later one.
    """

    def __init__(self, spark: SparkSession, folder: str, run_date: date):
        self._root = (
            Location(spark, folder).require_folder("export")
            / f"export-{run_date.isoformat()}"
        )
        self._names = {
            dataset: dataset_file_name(dataset, run_date) for dataset in DATASETS
        }

    def write(self, datasets: Mapping[str, DataFrame]) -> str:
        """Write each series in ascending time order with a single header, and return the new version's path.

        Each file holds at most one lookback window of hourly rows and is written directly by an executor task.
        """
        version_folder = begin_version(self._root)
        files_df = reduce(
            DataFrame.union, (self._files(name, datasets[name]) for name in DATASETS)
        )
        commit_version(
            version_folder, {"n_files": write_files(files_df, version_folder)}
        )
        return version_folder.path

    def read(self) -> dict[str, DataFrame]:
        """Read the latest export's datasets, adding ``file_name`` and ``line_no`` (excluding the header) to each row.

        A missing file, unexpected header or malformed line raises an error. Each file is split into lines by the
        task that reads it, so numbering the lines requires no materialization or shuffle.
        """
        version = get_current_version(self._root)
        if version is None:
            raise FileNotFoundError(f"{self._root.path} holds no complete export")
        n_files = version.manifest["n_files"]
        listing_df = stage(find_files(version.folder, self._names.values()), "listing")
        if listing_df.count() != n_files:
            raise FileNotFoundError(
                f"{version.folder.path} no longer has its {n_files} files"
            )
        listing_df = repartition_by_row_count(listing_df, n_files, weight=RUNUP)
        return {
            dataset: self._parsed(dataset, listing_df, version.folder)
            for dataset in DATASETS
        }

    def _files(self, dataset: str, df: DataFrame) -> DataFrame:
        line = to_csv(struct(*DATASETS[dataset]), CSV_OPTIONS).alias("line")
        lines = sort_array(collect_list(struct("time", line)))["line"]
        content = concat_ws(
            "\n", lit(_build_csv_header(dataset)), lines, lit("")
        ).alias("content")
        relative_path = format_string(
            f"item_id=%s/{self._names[dataset]}", "item_id"
        ).alias("name")
        return df.repartition("item_id").groupBy("item_id").agg(relative_path, content)

    def _with_verdict(self, files_df: DataFrame) -> DataFrame:
        expected_headers = create_map(
            *(
                lit(part)
                for dataset, name in self._names.items()
                for part in (name, _build_csv_header(dataset))
            )
        )
        is_header_mismatch = ~col("header").eqNullSafe(
            expected_headers[col("file_name")]
        )
        return files_df.withColumn(
            "file_reason",
            when(is_header_mismatch, concat(lit("Unexpected header in "), "path")),
        )

    def _parsed(
        self, dataset: str, listing_df: DataFrame, folder: Location
    ) -> DataFrame:
        files = InlineTextFiles(
            read_files(
                listing_df.where(col("file_name") == self._names[dataset]), folder
            )
        )
        lines_df = files.lines(self._with_verdict, preamble_lines=0)
        valid_df = lines_df.where(
            "IF(file_reason IS NULL, line IS NOT NULL, raise_error(file_reason))"
        )
        parsed_row = from_csv(
            "line", get_dataset_schema(dataset), {**CSV_OPTIONS, "mode": "FAILFAST"}
        )
        return valid_df.select(
            "file_name",
            (col("line_no") - 1).cast("int").alias("line_no"),
            inline(array(parsed_row)),
        )


def _build_csv_header(dataset: str) -> str:
    return ",".join(_HEADER_ALIASES.get(name, name) for name in DATASETS[dataset])
