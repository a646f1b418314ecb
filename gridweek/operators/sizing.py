"""Choose join strategies and partition counts from actual row counts instead of Spark's size estimates."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# A hash table of this many narrow rows takes tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
# Sorting this many narrow rows takes about 150 MB per task.
ROWS_PER_TASK = 1_000_000

_KEY_BUCKETS = 1024


def broadcast_if_small(
    side: DataFrame, n_rows: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Hint a broadcast join if ``n_rows`` (a count or upper bound) is at most ``max_rows``, otherwise a sort-merge join.

    Spark's estimate is unreliable here because it sizes exploded rows from the compressed rows they came from.
    """
    return side.hint("broadcast" if n_rows <= max_rows else "merge")


def repartition_by_row_count(
    rows: DataFrame, n_rows: int, keys: Sequence[str] = (), weight: int = 1
) -> DataFrame:
    """Repartition by ``keys``, or round-robin if there are none, into enough partitions to keep each task small.

    ``weight`` is the memory cost of a row relative to a narrow row. Spark sizes tasks by compressed bytes, and hourly
    rows compress to only a few. Data that fits in one task is returned unchanged; otherwise the partition count is
    rounded up to a multiple of the core count.
    """
    min_partitions = math.ceil(weight * n_rows / ROWS_PER_TASK)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores * math.ceil(min_partitions / n_cores), *keys)
        if min_partitions > 1
        else rows
    )


def repartition_for_aggregation(
    rows: DataFrame, keys: Sequence[str], weight: int = 1
) -> DataFrame:
    """Count the rows and apply ``repartition_by_row_count`` so that aggregating by ``keys`` needs no further shuffle.

    Rows are counted per key hash bucket to detect skew. If a single key would overload a task, round-robin
    partitioning is used instead, and partial aggregation reduces that key in each task before the shuffle.
    """
    bucket_counts_df = rows.groupBy(pmod(xxhash64(*keys), lit(_KEY_BUCKETS))).count()
    counts = [count for _, count in bucket_counts_df.collect()]
    is_skewed = (
        weight * (max(counts, default=0) - sum(counts) / _KEY_BUCKETS) > ROWS_PER_TASK
    )
    return repartition_by_row_count(
        rows, sum(counts), () if is_skewed else keys, weight
    )
