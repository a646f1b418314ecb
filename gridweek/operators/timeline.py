"""Per-series window operations: the train/test split and the recency flag.

The input has one row per series and hour, so each window partition is bounded by the series' time span.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from gridweek.functions.clock import hours_between
from gridweek.settings import HORIZON, RUNUP

TRAIN, TEST = "train", "test"


def with_holdout_split(hourly_df: DataFrame, test_rows: int = HORIZON) -> DataFrame:
    """Add ``rows_from_end`` and ``split``. The test set is sized in rows, so it spans more hours if there are gaps."""
    latest_first_window = Window.partitionBy("item_id").orderBy(desc("time"))
    ranked_df = hourly_df.withColumn(
        "rows_from_end", row_number().over(latest_first_window)
    )
    return ranked_df.withColumn(
        "split", when(col("rows_from_end") <= test_rows, TEST).otherwise(TRAIN)
    )


def with_recency(hourly_df: DataFrame) -> DataFrame:
    """Add ``series_end`` and ``recent``, which is true for the last 28 days of each series."""
    with_end_df = hourly_df.withColumn(
        "series_end", F.max("time").over(Window.partitionBy("item_id"))
    )
    return with_end_df.withColumn("recent", hours_between("time", "series_end") < RUNUP)
