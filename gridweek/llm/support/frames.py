"""DataFrame helpers that tolerate executor loss and heavy skew, such as one key holding a third of all rows."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    make_valid_utf8,
    md5,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from gridweek.llm.support.shelf import SliceStore
from gridweek.storage.workspace import create_unique_folder, write_table

# Maximum number of narrow rows to broadcast: a few tens of megabytes as a hash table.
BROADCAST_ROWS = 1_000_000
_SALTS = 256


class StagingArea:
    """Holds one job's intermediate tables in the shared folder and deletes them when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = create_unique_folder(spark, f"scratch-{label}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and truncate its lineage."""
        return write_table(df, self._folder / uuid.uuid4().hex)

    def shelve(self, rows: DataFrame) -> SliceStore:
        """Write ``rows`` partitioned by the ``slice`` column, so that tasks can read individual slices."""
        return SliceStore.write(rows, self._folder / uuid.uuid4().hex)


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 with U+FFFD. Spark accepts it, but Python does not."""
    return docs.select("doc_id", make_valid_utf8("text").alias("text"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized table of narrow rows and add a broadcast hint if it is small. Otherwise its join shuffles."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose id is not in the materialized table ``excluded_df``, preserving column order."""
    ids = broadcast_if_small(excluded_df.select(col("doc_id").alias("dropped_id")))
    return docs.join(ids, docs["doc_id"] == ids["dropped_id"], "left_anti")


def deduplicate_by_id(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id, chosen by content hash rather than by row order.

    Only the ids are read and shuffled unless there are duplicates.
    """
    rows = rows.where(col(id_column).isNotNull())
    by_id = rows.select(col(id_column).alias("id"), struct("*").alias("row")).groupBy(
        "id"
    )
    if by_id.count().where("count > 1").count() == 0:
        return rows
    return by_id.agg(min_by("row", md5(to_json("row"))).alias("row")).select("row.*")


def with_group_stats(rows: DataFrame, key: str) -> DataFrame:
    """Add ``first_id``, the smallest ``doc_id`` for each row's key, and ``group_size``, the row count for that key.

    Aggregates and joins on a salted key, so that the rows of a hot key are spread across tasks.
    """
    salted = rows.withColumn("salt", pmod(xxhash64("doc_id"), lit(_SALTS)))
    partial_stats = salted.groupBy(key, "salt").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("group_size")
    )
    key_window = Window.partitionBy(key)
    totals = partial_stats.withColumns(
        {
            "first_id": F.min("first_id").over(key_window),
            "group_size": F.sum("group_size").over(key_window),
        }
    )
    return salted.join(totals, [key, "salt"]).drop("salt")
