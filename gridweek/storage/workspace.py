"""Scratch space in the cluster's shared folder, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridweek.storage.paths import Location, OwnFolder

T = TypeVar("T")


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridweek-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir) / "gridweek"


def create_unique_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> OwnFolder:
    """Create a uniquely named folder under ``parent``, which defaults to the shared folder."""
    root = Location(spark, parent) if parent else get_shared_folder(spark)
    return (
        root / f"{label}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    ).create_folder()


def write_table(frame: DataFrame, table: Location) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    frame.write.parquet(table.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(table.path)


def stage(frame: DataFrame, label: str) -> DataFrame:
    """Materialize ``frame`` as a temporary Parquet table for reuse. It is deleted when the application exits.

    Unlike a cache, a written table survives executor loss, truncates the lineage, allows column
    pruning for each consumer, and gives the optimizer accurate size statistics.
    """
    folder = create_unique_folder(frame.sparkSession, f"staged-{label}")
    folder.remove_on_exit()
    return write_table(frame, folder / "rows")


def concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
