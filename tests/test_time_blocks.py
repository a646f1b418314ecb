"""Tests that block-wise filling matches whole-series filling and distributes long series across tasks."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from gridweek.operators.time_blocks import TimeBlocks
from gridweek.queries import series as queries
from tests.support import (
    MONDAY,
    assert_same_rows,
    hours,
    series,
    to_pandas,
    write_tables,
)

MEASURES = ["hour", "a.b", "block"]
LAGS = {"lag_1": 1, "lag_24": 24, "lag_60": 60}


@pytest.fixture(scope="module")
def delivered() -> pd.DataFrame:
    """Return series around the Unix epoch, from dense to single-row, with columns from fully populated to all null."""
    rng, series_pdfs = np.random.default_rng(0), []
    for item_id, n_hours in enumerate([400, 150, 20, 4, 2, 1] * 3):
        offsets = np.sort(rng.choice(500, n_hours, replace=False))
        values = np.where(
            rng.random((n_hours, 3)) < [0.8, 0.1, item_id % 2],
            rng.random((n_hours, 3)),
            np.nan,
        )
        times = pd.Timestamp(1969, 12, 20) + pd.to_timedelta(offsets, "h")
        series_pdfs.append(
            pd.DataFrame(values, columns=MEASURES).assign(item_id=item_id, time=times)
        )
    return pd.concat(series_pdfs)[["item_id", "time", *MEASURES]]


@pytest.mark.parametrize("block_hours", [1, 7, 60, 61, 10_000])
def test_regularize_and_fill_match_pandas_for_any_block_size(
    spark, delivered, block_hours
):
    schema = "item_id long, time timestamp_ntz, hour double, `a.b` double, block double"
    df = spark.createDataFrame(delivered, schema).replace(np.nan, None)
    blocks = TimeBlocks(block_hours)
    hourly_grids = [
        group.set_index("time")
        .assign(present=1)
        .asfreq("h")
        .assign(item_id=item_id)
        .reset_index()
        for item_id, group in delivered.groupby("item_id")
    ]

    regularized = pd.concat(
        grid.assign(present=grid.present.notna()) for grid in hourly_grids
    )
    assert_same_rows(
        to_pandas(blocks.regularize(df, MEASURES)),
        regularized[[*delivered.columns, "present"]],
    )
    filled = [
        grid[delivered.columns].ffill().bfill().assign(observed=grid.hour.notna())
        for grid in hourly_grids
    ]
    lagged = pd.concat(
        pdf.assign(**{name: pdf.hour.shift(lag) for name, lag in LAGS.items()})
        for pdf in filled
    )
    assert_same_rows(to_pandas(blocks.fill(df, MEASURES, LAGS)), lagged)


@pytest.mark.parametrize(
    "query", [queries.regularize_hourly, queries.fill_missing, queries.lag_features]
)
def test_long_series_with_large_gap_does_not_skew_partitions(spark, tmp_path, query):
    session = spark.newSession()
    start = datetime(1990, 1, 1)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    folder = write_tables(
        tmp_path, series_hours=series(1, [0.5], start) + series(1, np.full(20_000, 0.6))
    )

    partition_counts_df = (
        query(session, folder)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert (
        sum(counts) == (MONDAY - start) // hours(1) + 20_000
        and max(counts) < sum(counts) / 8
    )


def test_lag_features_scans_input_once(spark, sample_folder, capsys):
    lagged_df = queries.lag_features(spark, sample_folder)
    lagged_df.toArrow()
    lagged_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("FileScan") == 1


def test_empty_table_returns_no_rows_and_negative_lag_is_rejected(spark, tmp_path):
    empty_df = queries.fill_missing(spark, write_tables(tmp_path))
    assert empty_df.isEmpty()
    with pytest.raises(ValueError, match="at least one hour"):
        TimeBlocks().fill(empty_df, ["emissionfactor"], {"lead": -1})
