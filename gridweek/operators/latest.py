"""Deduplicate repeated and revised records, keeping the latest per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key, preserving its nulls.

    Rows that tie on ``order`` must be exact duplicates. ``aggregates`` are computed over all rows of
    the key and replace any column of the same name.

    Uses an aggregation instead of a ranking window, so partial aggregation reduces even a heavily
    skewed key to one row per task before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = df.groupBy(*keys)
    if len(order) == 1:
        # Aggregating each column separately keeps the aggregation buffer fixed-width, which avoids a sort.
        return grouped.agg(
            *(max_by(name, order[0]).alias(name) for name in value_cols), *extra_aggs
        )
    latest_record = F.max(
        struct(*order, *(name for name in value_cols if name not in order))
    )
    return grouped.agg(
        *(latest_record[name].alias(name) for name in value_cols), *extra_aggs
    )
