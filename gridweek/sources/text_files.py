"""Read text files with per-file headers as numbered lines.

Files are stored either as table rows or as raw files in a folder. In both cases the caller supplies one
header-parsing transform, and each line is returned with the parsed header columns of its file.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    parse_url,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    timestamp_millis,
    trim,
    unix_millis,
    url_decode,
    when,
    zeroifnull,
)

from gridweek.functions.parsing import split_text_lines
from gridweek.operators.ranges import with_row_index
from gridweek.operators.sizing import broadcast_if_small
from gridweek.storage.paths import Location, list_input_files
from gridweek.storage.workspace import stage

# Split metadata rows include a path and a header layout, so the broadcast limit is lower than for narrow rows.
_MAX_BROADCAST_SPLITS = 100_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TextFiles(ABC):
    """A collection of text files. ``listing`` has one row per file, with at least ``file_id`` and ``file_name``."""

    listing: DataFrame

    def described(self, transform: Transform) -> Self:
        """Return a copy with ``transform`` applied to the listing to add metadata columns."""
        return replace(self, listing=transform(self.listing))

    def where(self, condition: Column | str) -> Self:
        return replace(self, listing=self.listing.where(condition))

    @abstractmethod
    def lines(
        self, parse_header: Transform, preamble_lines: int | None = None
    ) -> DataFrame:
        """Return one row per file, plus one row per non-blank ``line`` after its header, with its ``line_no``.

        The header is the line after the preamble or, without a preamble, the first non-blank line.
        ``parse_header`` receives the listing with a nullable ``header`` column and adds columns that are carried
        on every row of the file. These must include ``file_reason``: if it is not null, only the file-level row
        is returned. ``line`` is null on file-level rows.
        """


@dataclass(frozen=True)
class InlineTextFiles(TextFiles):
    """Files stored in the listing's ``file_text`` column. Splitting them into lines requires no shuffle."""

    def lines(
        self, parse_header: Transform, preamble_lines: int | None = None
    ) -> DataFrame:
        leading_blanks = regexp_count(
            regexp_extract("file_text", r"^\ufeff?([ \r\n]*+)", 1), lit(r"\n")
        )
        header_index = leading_blanks if preamble_lines is None else lit(preamble_lines)
        files_df = self.listing.withColumns(
            {"lines": split_text_lines("file_text"), "header_at": header_index}
        )
        files_df = parse_header(
            files_df.withColumn("header", get("lines", "header_at")).drop("file_text")
        )
        valid_file_lines = when(isnull("file_reason"), col("lines"))
        lines_df = files_df.select(
            "*", posexplode_outer(valid_file_lines).alias("position", "line")
        )
        is_data = col("position") > col("header_at")
        lines_df = lines_df.where(
            expr("position IS NULL OR position = header_at")
            | (is_data & (trim("line") != ""))
        )
        line_cols = {
            "line_no": when(is_data, col("position").cast("bigint") + 1),
            "line": when(is_data, lines_df.line),
        }
        return lines_df.withColumns(line_cols).drop(
            "lines", "header", "header_at", "position"
        )


@dataclass(frozen=True)
class RawTextFiles(TextFiles):
    """Files in a folder and its subfolders. They are read in splits, so large files are processed in parallel."""

    folder: Location
    names: str

    @classmethod
    def find(cls, folder: Location, patterns: Collection[str]) -> Self:
        """List files matching any glob pattern, including empty ones, with ``path``, ``n_bytes`` and ``modified_at``.

        ``file_id`` is a zero-based index ordered by ``download=<n>`` partition (if any), then file stem, then
        folder. The IDs are therefore the same for any copy of the folder.
        """
        glob_filter = "{" + ",".join(patterns) + "}"
        binary_df = folder.spark.read.load(
            folder.path,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter=glob_filter,
        )
        metadata_df = binary_df.select(
            _uri_to_path(col("_metadata.file_path")),
            col("length").alias("n_bytes"),
            col("modificationTime").alias("modified_at"),
        )
        files_df = (
            list_input_files(binary_df)
            .select(_uri_to_path(col("address")))
            .join(metadata_df.hint("merge"), "path", "left")
        )
        files_df = files_df.fillna(0, ["n_bytes"]).withColumn(
            "file_name", substring_index("path", "/", -1)
        )
        download = extract_partition_value("download")
        stem = regexp_replace("file_name", r"\.[^.]*$", "")
        sort_keys = (
            isnull(download),
            download,
            stem,
            split(regexp_replace("path", "/[^/]*$", ""), "/"),
            col("path"),
        )
        return cls(
            stage(with_row_index(files_df, "file_id", sort_keys), "listing"),
            folder,
            glob_filter,
        )

    def lines(
        self, parse_header: Transform, preamble_lines: int | None = None
    ) -> DataFrame:
        """Join the lines to a lookup table holding each split's line offset and its file's header layout.

        The lookup table is broadcast if its row count is small enough. Otherwise the lines are shuffled by split.
        """
        raw_lines_df = self._scanned()
        preceding_splits = (
            Window.partitionBy("address")
            .orderBy("split")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        splits_df = raw_lines_df.groupBy("address", "split").agg(
            F.min("row").alias("first_row"), count("*").alias("n_lines")
        )
        line_offset = (
            zeroifnull(F.sum("n_lines").over(preceding_splits)) + 1 - col("first_row")
        )
        splits_df = stage(
            splits_df.select(
                "address",
                "split",
                _uri_to_path(splits_df.address),
                line_offset.alias("shift"),
            ),
            "splits",
        )

        row_number = F.row_number().over(
            Window.partitionBy("address").orderBy("split", "row")
        )
        candidates_df = (
            raw_lines_df.where(col("line").rlike(r"[^ \r]"))
            if preamble_lines is None
            else raw_lines_df
        )
        headers_df = candidates_df.withColumn("place", row_number).where(
            col("place") == (preamble_lines or 0) + 1
        )
        headers_df = headers_df.join(splits_df.hint("merge"), ["address", "split"])
        headers_df = headers_df.selectExpr(
            "path", "line AS header", "row + shift AS header_no"
        )
        files_df = stage(
            parse_header(
                self.listing.join(headers_df.hint("merge"), "path", "left")
            ).drop("header"),
            "layouts",
        )

        valid_splits_df = splits_df.join(
            files_df.where("file_reason IS NULL").hint("merge"), "path"
        )
        lines_df = raw_lines_df.join(
            broadcast_if_small(
                valid_splits_df, splits_df.count(), _MAX_BROADCAST_SPLITS
            ),
            ["address", "split"],
        )
        lines_df = lines_df.withColumn("line_no", expr("row + shift")).where(
            "line_no > header_no AND trim(line) != ''"
        )
        return (
            lines_df.drop("address", "split", "row", "shift")
            .unionByName(files_df, True)
            .drop("header_no")
        )

    def _scanned(self) -> DataFrame:
        """Read the raw lines, with a ``row`` ID that is consecutive within each split.

        The result is materialized because a second scan could produce different splits. Files modified outside the
        listing's time range are pruned, so an incremental load does not read earlier downloads.
        """
        modified_ms = unix_millis("modified_at")
        time_range = self.listing.agg(F.min(modified_ms), F.max(modified_ms)).first()
        reader = self.folder.spark.read.options(
            lineSep="\n", recursiveFileLookup=True, pathGlobFilter=self.names
        )
        is_in_range = col("_metadata.file_modification_time").between(
            *(timestamp_millis(lit(ms)) for ms in time_range)
        )
        raw_df = reader.text(self.folder.path).where(is_in_range)
        line = expr(
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
        )
        split_cols = expr("_metadata.file_path AS address"), expr(
            "_metadata.file_block_start AS split"
        )
        return stage(
            raw_df.select(
                *split_cols, monotonically_increasing_id().alias("row"), line
            ),
            "raw-lines",
        )


def extract_partition_value(name: str) -> Column:
    """Extract the integer from the ``<name>=<n>`` partition folder in ``path``, or null if there is none."""
    return regexp_extract("path", rf"^.*/{name}=(-?\d+)/", 1).try_cast("bigint")


def _uri_to_path(uri: Column) -> Column:
    """Extract the decoded path from a URI, since Spark does not format the scheme consistently."""
    return url_decode(
        F.replace(parse_url(uri, lit("PATH")), lit("+"), lit("%2B"))
    ).alias("path")
