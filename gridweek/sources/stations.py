"""Parse hourly weather station files: a preamble, a header, then padded comma-separated lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    nullif,
    split,
    struct,
    trim,
    when,
)

from gridweek.functions.parsing import (
    parse_hour_ending,
    find_header_index,
    tenths_to_degrees,
)
from gridweek.sources.text_files import TextFiles
from gridweek.storage.reports import Reports
from gridweek.storage.workspace import stage

# Station file layout: the preamble length and the source header of each required field.
PREAMBLE_LINES = 31
HEADERS = {"day": "YYYYMMDD", "closing_hour": "HH", "tenths": "T"}


def split_fields(files: TextFiles) -> DataFrame:
    """Return one row per non-blank data line, with the ``HEADERS`` fields as strings and their parsed values.

    A file whose header is missing a required field produces a single row with ``file_reason`` set.
    """
    return (
        files.lines(_with_header_layout, PREAMBLE_LINES)
        .where("file_reason IS NOT NULL OR line_no IS NOT NULL")
        .withColumn("fields", split("line", ","))
        .withColumns({name: trim(get("fields", f"{name}_at")) for name in HEADERS})
        .withColumns(
            {
                "time": parse_hour_ending("day", "closing_hour"),
                "air_temperature": tenths_to_degrees("tenths"),
            }
        )
    )


def parse_lines(files: TextFiles) -> DataFrame:
    """Parse each data line into a row. Valid lines have a ``time``; rejected lines and files have a ``rejection``."""
    reason = coalesce("file_reason", lit("invalid date or hour"))
    rejection = struct("file_name", "line_no", "line", reason.alias("reason"))
    return split_fields(files).select(
        "file_id",
        "station_id",
        "time",
        "air_temperature",
        when(isnull("time"), rejection).alias("rejection"),
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines, with ``file_id``, ``station_id``, ``time`` and ``air_temperature``."""
    return parsed_df.where(col("time").isNotNull()).drop("rejection")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines and files, each with a reason. ``line_no`` is null for file-level rejections."""
    return parsed_df.where(isnull("time")).select(
        "file_id", "station_id", "rejection.*"
    )


def read_lines(files: TextFiles, report_store: Reports) -> DataFrame:
    """Parse station files once, write the rejection report, and return the valid lines."""
    parsed_df = stage(parse_lines(files), "station-lines")
    report_store.write(rejected_station_lines=rejected(parsed_df))
    return accepted(parsed_df)


def get_latest_temperatures(lines_df: DataFrame) -> DataFrame:
    """Return the temperature from the latest file for each station and hour, breaking ties by highest value."""
    latest_record = F.max(struct("file_id", "air_temperature"))
    return lines_df.groupBy("station_id", "time").agg(
        latest_record["air_temperature"].alias("air_temperature")
    )


def _with_header_layout(files: DataFrame) -> DataFrame:
    """Add the index of each required field, and a ``file_reason`` for files with a missing or invalid header."""
    files = files.withColumn("headers", split(nullif(trim("header"), lit("")), " *, *"))
    files = files.withColumns(
        {
            f"{name}_at": find_header_index("headers", header)
            for name, header in HEADERS.items()
        }
    )
    file_reason = when(isnull("headers"), "no header line")
    for name, header in HEADERS.items():
        file_reason = file_reason.when(isnull(f"{name}_at"), f"no column {header}")
    return files.withColumn("file_reason", file_reason).drop("headers")
