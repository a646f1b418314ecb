"""Distributed I/O for individually named files, since Spark's writers only produce folders of part files."""

from collections.abc import Callable, Collection, Iterator

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index

from gridweek.storage.paths import Location
from gridweek.storage.task_files import ExecutorFolder

_FILES_PER_BATCH = 32


def write_files(files_df: DataFrame, folder: Location) -> int:
    """Write each row's ``content`` to ``name`` within the folder on the executors, and return the file count.

    Writes are idempotent, so task retries after executor loss are safe.
    """
    return for_each_file(
        files_df.select("name", col("content").cast("binary")),
        ExecutorFolder.of(folder).put,
    )


def find_files(folder: Location, file_names: Collection[str]) -> DataFrame:
    """Return the relative ``path`` and ``file_name`` of files matching ``file_names`` in the immediate subfolders.

    Each task lists many subfolders, whereas Spark's readers would launch one task per subfolder on every read.
    """
    executor_folder = ExecutorFolder.of(folder)
    target_names = set(file_names)

    def list_matching_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parents = batch["parent"].to_pylist()
            paths = [
                f"{parent}/{name}"
                for parent in parents
                for name in executor_folder.names(parent, FileType.File)
                if name in target_names
            ]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})

    subfolders = pa.table(
        {"parent": pa.array(executor_folder.names("", FileType.Directory), pa.string())}
    )
    files_df = folder.spark.createDataFrame(subfolders).mapInArrow(
        list_matching_files, "path string"
    )
    return files_df.withColumn("file_name", substring_index("path", "/", -1))


def read_files(files_df: DataFrame, folder: Location) -> DataFrame:
    """Read the file at each row's relative ``path`` into ``file_text`` on the executors. The files must be small."""
    executor_folder = ExecutorFolder.of(folder)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(offset, _FILES_PER_BATCH)
                texts = [
                    executor_folder.get(path).decode(errors="replace")
                    for path in chunk["path"].to_pylist()
                ]
                yield chunk.append_column("file_text", pa.array(texts, pa.string()))

    return files_df.mapInArrow(
        read_batches, files_df.withColumn("file_text", lit("")).schema
    )


def for_each_file(files_df: DataFrame, action: Callable[..., None]) -> int:
    """Call ``action`` on the executors with each row's column values, and return the row count."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                action(*(value.as_py() for value in row))
            yield pa.record_batch({"n_files": [batch.num_rows]})

    return (
        files_df.mapInArrow(process_batches, "n_files long")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )
