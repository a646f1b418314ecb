"""Scalable integer range expansion and global row indexing."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, spark_partition_id

from gridweek.storage.workspace import stage

_BLOCK_SIZE = 65_536


def explode_range(
    df: DataFrame,
    output_col: str,
    first_expr: str,
    last_expr: str,
    spread: bool = False,
) -> DataFrame:
    """Repeat each row for every integer from ``first_expr`` to ``last_expr`` inclusive, stored in ``output_col``.

    The range is split into blocks to limit array size. ``spread`` distributes the blocks across all shuffle partitions.
    """
    blocks_df = df.selectExpr(
        "*",
        f"explode(sequence(bigint({first_expr}), {last_expr}, {_BLOCK_SIZE})) AS block_start",
    )
    if spread:
        blocks_df = blocks_df.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    block_range = f"sequence(int(block_start), int(least(block_start + {_BLOCK_SIZE - 1}, {last_expr})))"
    return blocks_df.selectExpr("*", f"explode({block_range}) AS {output_col}").drop(
        "block_start"
    )


def with_row_index(
    df: DataFrame, output_col: str, order: Sequence[Column]
) -> DataFrame:
    """Add a zero-based row index by ``order``, which must have no ties. Only partition row counts are collected.

    The partitions are materialized first, because Spark samples the range boundaries and they may change on recomputation.
    """
    partitioned_df = stage(
        df.repartitionByRange(*order).withColumn("range", spark_partition_id()),
        "ranges",
    )
    counts = dict(partitioned_df.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (
                counts.get(partition_id, 0)
                for partition_id in range(max(counts, default=0))
            ),
            initial=0,
        )
    )
    row_number = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return partitioned_df.withColumn(
        output_col, get(lit(offsets).cast("array<bigint>"), "range") + row_number - 1
    ).drop("range")
