"""A write-once table stored in numbered slices, so that any task can read just the slices it needs.

When each slice of one table must be paired with many slices of another, a join would shuffle a copy of each
slice for every pair. With a slice store, Spark distributes only the slice ids of each pair.
"""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gridweek.storage.paths import Location
from gridweek.storage.task_files import ExecutorFolder


@dataclass(frozen=True)
class SliceStore:
    """Parquet slices stored in a shared folder, so that they survive executor loss."""

    folder: ExecutorFolder
    schema: pa.Schema

    @classmethod
    def write(cls, rows: DataFrame, folder: Location) -> Self:
        """``rows`` should be partitioned by their integer ``slice`` already, which gives one file for each."""
        rows.write.partitionBy("slice").parquet(folder.path)
        return cls(
            ExecutorFolder.of(folder),
            to_arrow_schema(rows.drop("slice").schema.toNullable()),
        )

    def read(self, slice_id: int) -> pa.Table:
        """Read one slice, which may be empty. Raises an error if the task cannot access the store's folder."""
        file_system, path = self.folder.locate(f"slice={slice_id}")
        files = file_system.get_file_info(FileSelector(path, allow_not_found=True))
        if not files:
            file_system.get_file_info(FileSelector(path.rpartition("/")[0]))
        file_paths = sorted(file.path for file in files if file.extension == "parquet")
        tables = (
            pq.ParquetFile(file_path, filesystem=file_system).read(use_threads=False)
            for file_path in file_paths
        )
        return pa.concat_tables(
            [self.schema.empty_table(), *(table.cast(self.schema) for table in tables)]
        )
