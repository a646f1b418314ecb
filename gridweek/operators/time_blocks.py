"""Resample each series to an hourly grid, fill missing values and compute lags, partitioned by time block.

Rows are shuffled once, by series and block, so a long series or a large gap is distributed across many tasks. Filling
a block only requires the last non-null value of each column before it. Those values are propagated through one
summary row per block, so only the summaries of a whole series ever share a task. To compute lags, each block also
receives a copy of the rows immediately preceding it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    floor,
    last,
    lead,
    row_number,
    sequence,
    when,
)

from gridweek.functions.clock import HOURS_PER_WEEK, to_epoch_hour, from_epoch_hour
from gridweek.functions.columns import quoted_col, to_aliased_columns

_BLOCK_KEYS = ("item_id", "block")


@dataclass(frozen=True)
class TimeBlocks:
    """Resample series to a gapless hourly grid. Expects one row per ``item_id`` and hour-aligned ``time``."""

    block_hours: int = 12 * HOURS_PER_WEEK

    def regularize(
        self, hourly_df: DataFrame, value_columns: Sequence[str]
    ) -> DataFrame:
        """Add rows for missing hours, with null values and ``present`` set to false. Existing values are unchanged."""
        raw_columns = (
            col(f"value_{index}").alias(name)
            for index, name in enumerate(value_columns)
        )
        return self._grid(hourly_df, value_columns, lookback=0).select(
            "item_id", "time", *raw_columns, "present"
        )

    def fill(
        self,
        hourly_df: DataFrame,
        value_columns: Sequence[str],
        lags: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Forward-fill, then backward-fill each value column. ``observed`` marks where the first one was non-null.

        ``lags`` maps additional output column names to lags, in hours, of the first value column after filling.
        """
        lags = lags or {}
        if min(lags.values(), default=1) < 1:
            raise ValueError(f"A lag must be at least one hour: {lags}")
        block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("clock")
        filled_df = self._grid(
            hourly_df, value_columns, max(lags.values(), default=0)
        ).select(
            "item_id",
            when(col("clock") >= col("block") * self.block_hours, col("time")).alias(
                "time"
            ),
            *(
                col(f"filled_{index}").alias(name)
                for index, name in enumerate(value_columns)
            ),
            col("value_0").isNotNull().alias("observed"),
            *(
                F.lag("filled_0", lag).over(block_window).alias(name)
                for name, lag in lags.items()
            ),
        )
        return filled_df.where("time IS NOT NULL")

    def _grid(
        self, hourly_df: DataFrame, value_columns: Sequence[str], lookback: int
    ) -> DataFrame:
        """Return raw and filled values for every epoch hour (``clock``) in each block and its ``lookback`` overlap."""
        indexes = range(len(value_columns))
        block_size = self.block_hours
        values = (
            quoted_col(name).alias(f"value_{index}")
            for index, name in enumerate(value_columns)
        )
        df = hourly_df.select("item_id", to_epoch_hour("time").alias("hour"), *values)
        block_ids = sequence(
            floor(df.hour / block_size), floor((df.hour + lookback) / block_size)
        )
        # Filter explicitly: Spark would infer this filter only for the join branch, preventing exchange reuse.
        df = df.withColumn("block", explode(block_ids)).where(
            "item_id IS NOT NULL AND block IS NOT NULL"
        )
        # An empty block is a single row until it is exploded, so fix the partition count to prevent AQE coalescing.
        num_partitions = int(
            hourly_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        df = df.repartition(num_partitions, *_BLOCK_KEYS)
        blocks_df = self._openings(df, indexes, lookback).repartition(
            num_partitions, *_BLOCK_KEYS
        )

        block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("hour")
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        intervals_df = blocks_df.join(
            df.hint("merge"), list(_BLOCK_KEYS), "left"
        ).withColumns(
            {
                "start": when(
                    row_number().over(block_window) == 1, col("start")
                ).otherwise(col("hour")),
                "end": coalesce(lead("hour").over(block_window) - 1, "end"),
                **{
                    f"latest_{index}": last(f"value_{index}", ignorenulls=True).over(
                        running_window
                    )
                    for index in indexes
                },
            }
        )
        columns = to_aliased_columns(
            present="clock <=> hour",
            **{
                f"value_{index}": f"IF(clock = hour, value_{index}, NULL)"
                for index in indexes
            },
            **{
                f"filled_{i}": f"coalesce(IF(clock >= hour, latest_{i}, NULL), carried_{i})"
                for i in indexes
            },
        )
        exploded_df = intervals_df.selectExpr(
            "*", "explode(sequence(start, end)) AS clock"
        )
        return exploded_df.select(
            *_BLOCK_KEYS, "clock", from_epoch_hour("clock").alias("time"), *columns
        )

    def _openings(self, df: DataFrame, indexes: range, lookback: int) -> DataFrame:
        """Return the ``start``, ``end`` and initial fill values of every block in each series, including empty ones."""
        block_size = self.block_hours
        before_overlap = f"hour < (block + 1) * {block_size} - {lookback}"
        aggregates = to_aliased_columns(
            first_hour="min(hour)",
            last_hour="max(hour)",
            **{
                f"first_{i}": f"min_by(value_{i}, IF(isnotnull(value_{i}), hour, NULL))"
                for i in indexes
            },
            **{
                f"last_{i}": f"max_by(value_{i}, IF(isnotnull(value_{i}) AND {before_overlap}, hour, NULL))"
                for i in indexes
            },
        )
        series_window = Window.partitionBy("item_id").orderBy("block")
        full_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
        initial_values = {
            f"entering_{i}": coalesce(
                last(f"last_{i}", ignorenulls=True).over(preceding_window),
                first(f"first_{i}", ignorenulls=True).over(full_window),
            )
            for i in indexes
        }
        nonempty_blocks_df = (
            df.groupBy(*_BLOCK_KEYS)
            .agg(*aggregates)
            .withColumns(
                {
                    "first_hour": F.min("first_hour").over(full_window),
                    "last_hour": F.max("last_hour").over(full_window),
                }
            )
            .withColumns(
                {
                    **initial_values,
                    "until": coalesce(lead("block").over(series_window) - 1, "block"),
                }
            )
        )
        block_columns = to_aliased_columns(
            block="each",
            start=f"greatest(each * {block_size} - {lookback}, first_hour)",
            end=f"least((each + 1) * {block_size} - 1, last_hour)",
            **{
                f"carried_{i}": f"coalesce(IF(each > block, last_{i}, NULL), entering_{i})"
                for i in indexes
            },
        )
        blocks_df = nonempty_blocks_df.selectExpr(
            "*", "explode(sequence(block, until)) AS each"
        )
        return blocks_df.where(f"each * {block_size} <= last_hour").select(
            "item_id", *block_columns
        )
