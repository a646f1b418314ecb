"""Reader for CSV exports of the electricity mix and of solar and wind production.

Spark's CSV reader applies a single column order to all files and does not record what it skips. These
exports vary in column order and are often malformed, so each file is parsed line by line and its
columns are resolved from its own header.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    struct,
    transform,
    trim,
    when,
)

from gridweek.functions.codes import ALL_SOURCES, MIX
from gridweek.functions.parsing import (
    split_csv_fields,
    parse_csv_timestamp,
    parse_finite_double,
    find_header_index,
    unquote,
)
from gridweek.sources import downloads
from gridweek.sources.text_files import TextFiles
from gridweek.storage.reports import Reports
from gridweek.storage.workspace import stage

HISTORY, FORECAST = "history", "forecast"

# File name patterns of the downloaded exports. The first matching pattern takes precedence.
FILE_PATTERNS = {
    (HISTORY, "mix"): "electriciteitsmix-*-uur-data.csv",
    (HISTORY, "sun"): "zon-*-uur-data.csv",
    (HISTORY, "land-wind"): "wind-*-uur-data.csv",
    (HISTORY, "sea-wind"): "zeewind-*-uur-data.csv",
    (FORECAST, "sun"): "zon-uur-voorspelling*.csv",
    (FORECAST, "land-wind"): "wind-uur-voorspelling*.csv",
    (FORECAST, "sea-wind"): "zeewind-uur-voorspelling*.csv",
}

# Header names of the columns to read.
TIME_HEADER = "validfrom (UTC)"
VOLUME_HEADER = "volume (kWh)"
FACTOR_HEADER = "emissionfactor (kg CO2/kWh)"

_FILE_COLUMNS = ("file_id", "item_id", "kind", "source_name")


def find_files(
    spark: SparkSession,
    folder: str,
    kinds: Collection[str] = (HISTORY, FORECAST),
    sources: Collection[str] = ALL_SOURCES,
) -> TextFiles:
    """Find the exports of the given kinds and sources in a folder, adding ``kind`` and ``source_name``."""
    patterns = [
        pattern
        for (kind, source), pattern in FILE_PATTERNS.items()
        if kind in kinds and source in sources
    ]
    if not patterns:
        raise ValueError(
            f"No export is of kind {list(kinds)} and source {list(sources)}"
        )
    return (
        downloads.energy_files(spark, folder, patterns)
        .described(classify)
        .where(col("kind").isin(*kinds))
    )


def classify(files: DataFrame) -> DataFrame:
    """Derive ``kind`` and ``source_name`` from the file name. Both are null if no export pattern matches."""
    conditions = {
        key: downloads.matches(col("file_name"), pattern)
        for key, pattern in FILE_PATTERNS.items()
    }
    return files.withColumns(
        {
            "kind": coalesce(
                *(when(is_match, kind) for (kind, _), is_match in conditions.items())
            ),
            "source_name": coalesce(
                *(
                    when(is_match, source)
                    for (_, source), is_match in conditions.items()
                )
            ),
        }
    )


def parse_lines(files: TextFiles) -> DataFrame:
    """Parse classified files into one row per header and one row per non-blank data line.

    Valid lines have a ``time``. Rejected lines have a ``reason``, along with their ``file_name`` and
    ``line``. If an entire file is rejected, only its header row is returned, with the reason.
    """
    lines_df = files.lines(_with_header_layout).withColumn(
        "fields", split_csv_fields("line")
    )
    raw_values_df = lines_df.withColumns(
        {
            name: trim(unquote(get("fields", f"{name}_at")))
            for name in ("time", "volume", "factor")
        }
    )
    parsed_df = raw_values_df.withColumns(
        {"time": parse_csv_timestamp("time"), "is_header": isnull("line_no")}
    )
    reason = when(col("is_header"), col("file_reason")).when(
        isnull("time"), "invalid time"
    )
    rejection = struct("file_name", "line_no", "line", reason.alias("reason"))
    return parsed_df.select(
        *_FILE_COLUMNS,
        "time",
        parse_finite_double("volume").alias("volume"),
        parse_finite_double("factor").alias("emissionfactor"),
        "is_header",
        when(reason.isNotNull(), rejection).alias("rejection"),
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines with their file metadata, ``time``, ``volume`` and ``emissionfactor`` (mix only)."""
    return parsed_df.where(col("time").isNotNull()).select(
        *_FILE_COLUMNS, "time", "volume", "emissionfactor"
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines and files with their reasons. ``line_no`` is null for file-level rejections."""
    return parsed_df.where(col("rejection.reason").isNotNull()).select(
        "file_id", "item_id", "rejection.*"
    )


def read_valid_lines(
    files: TextFiles, reports: Reports, report_name: str = "rejected_energy_lines"
) -> DataFrame:
    """Parse classified files once, write the rejected records to a report, and return the valid lines."""
    parsed_df = stage(parse_lines(files), "energy-lines")
    reports.write(**{report_name: rejected(parsed_df)})
    return accepted(parsed_df)


def build_file_catalog(files: TextFiles) -> DataFrame:
    """Return one row per file with its classification, read status, row counts and time range."""
    is_rejected = col("rejection").isNotNull()
    aggregates = {
        "n_rows": count("time"),
        "n_rejected": count_if(is_rejected),
        "first_time": F.min("time"),
        "last_time": F.max("time"),
    }
    is_file_rejected = bool_or(col("is_header") & is_rejected)
    status = (
        when(isnull("kind"), "ignored")
        .when(is_file_rejected, "rejected")
        .otherwise("read")
    )
    return (
        parse_lines(files.described(classify))
        .groupBy(*_FILE_COLUMNS)
        .agg(
            status.alias("status"),
            *(
                when(~is_file_rejected, agg).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )


def missing_sources(files: TextFiles, sources: Collection[str]) -> DataFrame:
    """Return the sources that have no file, for each series that has at least one file."""
    missing = array_except(lit(list(sources)), collect_set("source_name"))
    return (
        files.listing.groupBy("item_id")
        .agg(missing.alias("absent"))
        .select(
            "item_id",
            explode("absent").alias("source_name"),
            lit("no file").alias("reason"),
        )
    )


def _with_header_layout(files: DataFrame) -> DataFrame:
    """Add each file's column indexes and, if it cannot be read, the rejection reason."""
    is_export = col("kind").isNotNull()
    is_mix = col("source_name") == MIX
    files = files.withColumn("headers", transform(split_csv_fields("header"), unquote))
    files = files.withColumns(
        {
            "time_at": find_header_index("headers", TIME_HEADER),
            "volume_at": find_header_index("headers", VOLUME_HEADER),
            "factor_at": when(is_mix, find_header_index("headers", FACTOR_HEADER)),
        }
    )
    return files.withColumn(
        "file_reason",
        when(~is_export, "unknown file name")
        .when(trim(concat_ws("", "headers")) == "", "empty file")
        .when(isnull("time_at"), f"no column {TIME_HEADER}")
        .when(isnull("volume_at"), f"no column {VOLUME_HEADER}")
        .when(is_mix & isnull("factor_at"), f"no column {FACTOR_HEADER}"),
    ).drop("headers")
