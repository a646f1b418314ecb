"""Test that larger inputs produce more partitions rather than larger ones, without changing the results."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from gridweek.models.direct import Direct
from gridweek.models.features import Features
from gridweek.models.leaf_bands import LeafBands
from gridweek.models.running_regression import IncrementalRegression
from gridweek.models.shared import EarlyStopping
from gridweek.operators import sizing
from gridweek.operators.align import join_station_weather, pivot_sources
from gridweek.queries import readings, readings_sql, series_sql, streams_sql
from gridweek.queries.trials import PRODUCTION_TWO_DAYS_AHEAD
from gridweek.settings import WEEK_AHEAD
from gridweek.sources.series import deduplicate_hours_with_audit, measured_hours
from gridweek.sources.tables import read_table
from gridweek.storage.reports import Reports
from gridweek.streaming.readings import CurrentReadings
from tests.support import (
    assert_same_rows,
    reading,
    rows,
    run_sql,
    series,
    to_pandas,
    make_weather_driven_series,
    write_tables,
)

TASK_ROW_LIMIT = 400


def patch_task_row_limit(monkeypatch) -> None:
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", TASK_ROW_LIMIT, raising=False)


def max_partition_size(df: DataFrame) -> int:
    return (
        to_pandas(df.select(spark_partition_id().alias("task")))
        .task.value_counts()
        .max()
    )


@pytest.fixture
def learnt_from(monkeypatch) -> list[DataFrame]:
    """Capture the training DataFrames passed to MLlib's Estimator.fit."""
    training_dfs, original_fit = [], Estimator.fit
    monkeypatch.setattr(
        Estimator,
        "fit",
        lambda estimator, df: training_dfs.append(df) or original_fit(estimator, df),
    )
    return training_dfs


@pytest.mark.parametrize("spec", [PRODUCTION_TWO_DAYS_AHEAD, WEEK_AHEAD])
def test_boosted_trees_are_unchanged_with_small_partitions(
    spark, monkeypatch, learnt_from, spec
):
    feature_cols = list(Features(spec).in_advance)
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(3000, len(feature_cols))), columns=feature_cols)
    pdf = pdf.assign(
        surprise=pdf.weeks_ago.abs() + rng.normal(size=3000),
        validates=pdf.index % 5 == 0,
    )
    examples_df = spark.createDataFrame(
        pdf.assign(anchor=0.0, scale=1.0, anchor_sigma=1.0)
    ).coalesce(1)

    def fit_and_predict() -> pd.DataFrame:
        model = Direct.fit(examples_df, spec, EarlyStopping(max_rounds=2))
        return to_pandas(
            model.predict(examples_df, spec).select("surprise", "direct_mean")
        )

    expected = fit_and_predict()
    patch_task_row_limit(monkeypatch)
    assert_same_rows(fit_and_predict(), expected)
    assert (
        expected.direct_mean.nunique() > 2
        and max_partition_size(learnt_from[-1]) <= TASK_ROW_LIMIT / 2
    )


def test_incremental_regression_splits_large_load_across_partitions(
    spark, monkeypatch, tmp_path
):
    input_rows = [
        row for item in range(40) for row in make_weather_driven_series(item, 60)
    ]
    load_df = measured_hours(
        spark, write_tables(tmp_path / "data", series_hours=input_rows)
    )
    expected = to_pandas(
        IncrementalRegression(spark, str(tmp_path / "whole")).update(
            load_df, Reports(spark)
        )
    )
    patch_task_row_limit(monkeypatch)
    parameters_df = IncrementalRegression(spark, str(tmp_path / "dealt")).update(
        load_df, Reports(spark)
    )

    assert_same_rows(to_pandas(parameters_df), expected)
    states = [
        pd.read_parquet(part)
        for part in (tmp_path / "dealt").glob("**/state/*.parquet")
    ]
    assert (
        len(expected) == 40
        and max(state.n_hours.sum() for state in states) <= TASK_ROW_LIMIT
    )


def test_leaf_bands_are_unchanged_with_small_partitions(
    spark, monkeypatch, learnt_from
):
    lead, noise = np.random.default_rng(0).normal(size=(2, 3000))
    errors_df = spark.createDataFrame(
        pd.DataFrame({"lead": lead, "error": noise * np.exp(lead)})
    ).coalesce(1)
    expected = LeafBands.fit(errors_df, ["lead"], min_leaf_hours=500).deciles
    patch_task_row_limit(monkeypatch)

    assert LeafBands.fit(errors_df, ["lead"], min_leaf_hours=500).deciles == expected
    assert (
        len(expected) > 2 and max_partition_size(learnt_from[-1]) <= TASK_ROW_LIMIT / 2
    )


def test_hour_deduplication_bounds_partition_size(spark, monkeypatch, tmp_path):
    base_rows = series(1, [0.3] * 1500)
    folder = write_tables(
        tmp_path,
        series_hours=base_rows + base_rows[:50] + series(1, [None, 0.3, 0.4] * 10),
    )
    patch_task_row_limit(monkeypatch)
    deduplicated_df = deduplicate_hours_with_audit(
        read_table(spark, folder, "series_hours")
    )

    assert_same_rows(
        to_pandas(deduplicated_df.drop("row_id")),
        run_sql(folder, series_sql.TO_SERIES_FRAME),
    )
    assert max_partition_size(deduplicated_df) <= TASK_ROW_LIMIT / 2


def test_skewed_key_is_split_across_partitions(spark, monkeypatch):
    patch_task_row_limit(monkeypatch)
    skewed_df = spark.range(3000, numPartitions=1).selectExpr(
        "IF(id < 2000, NULL, id) AS key"
    )
    repartitioned_df = sizing.repartition_for_aggregation(skewed_df, ["key"])
    assert (
        repartitioned_df.count() == 3000
        and max_partition_size(repartitioned_df) <= TASK_ROW_LIMIT
    )
    assert sizing.repartition_for_aggregation(
        skewed_df.where("key < 0"), ["key"]
    ).isEmpty()


def test_pivot_sources_bounds_partition_size(spark, monkeypatch):
    columns = (
        "id DIV 5000 AS item_id",
        "id DIV 2 AS time",
        "'sun' AS source_name",
        "id AS file_id",
        "-id AS volume",
    )
    patch_task_row_limit(monkeypatch)
    pivoted_df = pivot_sources(
        spark.range(6000, numPartitions=1).selectExpr(*columns), ["sun"], ["file_id"]
    )

    assert rows(pivoted_df, "time", "volume_sun") == [
        (hour, -2 * hour - 1) for hour in range(3000)
    ]
    assert max_partition_size(pivoted_df) <= TASK_ROW_LIMIT


def test_station_temperatures_use_sort_merge_join_instead_of_broadcast(spark, capsys):
    history_df = spark.range(3).selectExpr("id AS item_id", "7 AS time")
    stations_df = spark.range(2).selectExpr("id AS item_id", "260 + id AS station_id")
    temperatures_df = spark.range(9).selectExpr(
        "253 + id AS station_id", "id AS time", "id / 2 AS air_temperature"
    )
    joined_df = join_station_weather(history_df, stations_df, temperatures_df)

    assert rows(joined_df, "item_id", "air_temperature") == [
        (0, 3.5),
        (1, None),
        (2, None),
    ]
    joined_df.explain()
    assert "SortMergeJoin [station_id" in capsys.readouterr().out


def make_revised_readings(start: datetime, classification: int) -> list[dict]:
    """Return 100 hourly solar readings for each of ten series, ingested before the first run and revised before the last."""
    return [
        reading(
            item,
            2,
            start + timedelta(hours=hour),
            float(landed_at.day),
            landed_at,
            classification=classification,
        )
        for landed_at in (datetime(2025, 1, 19), datetime(2025, 1, 22))
        for item in range(10)
        for hour in range(100)
    ]


def test_horizon_window_bounds_partition_size(spark, monkeypatch, tmp_path):
    folder = write_tables(
        tmp_path,
        grid_readings=make_revised_readings(datetime(2025, 1, 22), classification=1),
    )
    patch_task_row_limit(monkeypatch)
    horizon_df = readings.horizon_window(spark, folder)

    assert_same_rows(
        to_pandas(horizon_df), run_sql(folder, readings_sql.HORIZON_WINDOW)
    )
    assert (
        horizon_df.count() == 3000 and max_partition_size(horizon_df) <= TASK_ROW_LIMIT
    )


def test_streaming_upsert_bounds_partition_size(spark, monkeypatch, tmp_path):
    folder = write_tables(
        tmp_path / "data",
        grid_readings=make_revised_readings(datetime(2025, 1, 10), classification=2),
    )
    patch_task_row_limit(monkeypatch)
    job = CurrentReadings(spark, str(tmp_path / "state"))
    job.catch_up(folder)
    job.merge_batch(job.select(read_table(spark, folder, "grid_readings")))
    current_df = job.result()

    assert_same_rows(
        to_pandas(current_df), run_sql(folder, streams_sql.STREAM_UPSERT_READINGS)
    )
    assert max_partition_size(current_df) <= TASK_ROW_LIMIT


def test_runup_window_shuffles_once_for_all_run_dates(
    spark, monkeypatch, tmp_path, capsys
):
    folder = write_tables(
        tmp_path,
        grid_readings=make_revised_readings(datetime(2025, 1, 10), classification=2),
    )
    patch_task_row_limit(monkeypatch)
    runup_df = readings.runup_window(spark, folder)
    runup_df.explain()
    after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange")

    assert (
        "Generate" in after_shuffle
        and "Generate" not in before_shuffle
        and "Sort" not in before_shuffle
    )
    assert_same_rows(to_pandas(runup_df), run_sql(folder, readings_sql.RUNUP_WINDOW))
