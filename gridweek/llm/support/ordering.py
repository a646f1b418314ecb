"""Exact running totals and balanced range partitioning over a global order, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    get,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from gridweek.llm.support.frames import StagingArea

# The first key of every range is collected to the driver, so the number of ranges is capped.
MAX_RANGES = 65_536
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    staging: StagingArea,
    group_by: str | None = None,
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over the preceding rows in the group, and ``total``, the group's sum.

    ``order_by`` must be unique within a group. The rows are range-partitioned, each partition is summed, and
    only those sums are accumulated per group. The partitions are materialized first, because Spark samples
    the range boundaries and would pick different ones on recomputation.
    """
    df = df.withColumn("group", col(group_by) if group_by else lit(0))
    partitioned = staging.stage(
        df.repartitionByRange("group", *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy("group")
    offsets = (
        partitioned.groupBy("group", "range")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "before": _sum_preceding_weight(group_window.orderBy("range")),
                "total": F.sum("weight").over(group_window),
            }
        )
        .drop("weight")
    )
    local_offset = _sum_preceding_weight(
        Window.partitionBy("group", "range").orderBy(*order_by)
    )
    with_totals = partitioned.join(offsets, ["group", "range"]).withColumn(
        "before", col("before") + local_offset
    )
    return with_totals.drop("group", "range")


def compute_balanced_ranges(
    df: DataFrame, order_by: Sequence[str], n_ranges: int, staging: StagingArea
) -> DataFrame:
    """Split ordered rows into ranges of equal ``weight``, each with a 0-based id ``run`` and ``first`` and ``last`` keys.

    A row belongs to the range that contains the midpoint of its weight. Empty ranges are omitted.
    """
    if not 1 <= n_ranges <= MAX_RANGES:
        raise ValueError(f"Cannot cut into {n_ranges} runs: choose 1 to {MAX_RANGES}")
    range_id = expr(
        f"cast(cast(2 * before + weight AS decimal(25)) * {n_ranges} div (2 * total) AS int)"
    )
    key = struct(*order_by)
    with_totals = with_running_totals(df, order_by, staging)
    return with_totals.groupBy(range_id.alias("run")).agg(
        F.min(key).alias("first"), F.max(key).alias("last")
    )


def lookup_range(ranges_df: DataFrame, *key: Column | str) -> Column:
    """Return the id of the range containing ``key``, by binary search on the first keys. Avoids joining wide rows."""
    boundaries = sorted(
        ranges_df.select("run", to_json("first", _LOSSLESS_JSON_OPTIONS)).collect()
    ) or [(0, "{}")]
    range_ids, first_keys = zip(*boundaries)
    key_type = ranges_df.schema["first"].dataType.toNullable()
    starts = from_json(
        lit(f"[{','.join(first_keys)}]"), ArrayType(key_type), _LOSSLESS_JSON_OPTIONS
    )
    search_key = struct(*key).cast(key_type)
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    index = aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(starts, acc + step) <= search_key, acc + step
        ).otherwise(acc),
    )
    return get(from_json(lit(str(list(range_ids))), "array<int>"), index)


def _sum_preceding_weight(window) -> Column:
    return F.sum("weight").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "weight"
    )
