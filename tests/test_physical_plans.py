"""Regression tests for the physical plan properties that queries need to scale, such as pushdown and shuffles."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date

from gridweek.functions.clock import add_hours, start_of_day, is_in_day_window
from gridweek.plans.prediction import score_published
from gridweek.queries import files, forecasts, quality, readings
from gridweek.storage.bundles import ForecastArchive
from gridweek.storage.workspace import stage
from tests.support import rows
from tests.test_storage import FIRST, make_bundle


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_operators(plan: str, name: str) -> list[str]:
    return re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE)


def find_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*?), \d+\)", plan)
    ]


def test_request_filters_are_pushed_down_to_scan(spark, sample_folder, plan_of):
    plan = plan_of(readings.select_readings(spark, sample_folder))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert all(
        predicate in pushed_filters
        for predicate in (
            "In(type_code",
            "EqualTo(classification,2)",
            "LessThan(validfrom",
        )
    )
    assert not find_operators(plan, "Exchange")


def test_univariate_model_prunes_covariate_columns(spark, sample_folder, plan_of):
    plan = plan_of(forecasts.forecast_theta(spark, sample_folder))
    (schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", schema) == [
        "row_id",
        "item_id",
        "hour_start",
        "emissionfactor",
    ]
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [readings.assemble_sources, readings.runup_window, readings.horizon_window]
)
def test_sources_are_deduplicated_and_pivoted_in_one_shuffle(
    spark, sample_folder, plan_of, query
):
    plan = plan_of(query(spark, sample_folder))
    (keys,) = find_shuffle_keys(plan)
    assert "time" in keys and "partial_max" in plan


@pytest.mark.parametrize(
    "query",
    [quality.gap_report, quality.production_forecast_accuracy, quality.covariate_drift],
)
def test_hours_are_deduplicated_before_partitioning_by_series(
    spark, sample_folder, plan_of, query
):
    assert "time" in find_shuffle_keys(plan_of(query(spark, sample_folder)))[0]


def test_scoring_reads_only_the_published_period(
    spark, sample_folder, plan_of, tmp_path
):
    ForecastArchive(spark, str(tmp_path)).publish(FIRST, make_bundle(spark, FIRST, 1.0))
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: (.*)",
            plan_of(score_published(spark, sample_folder, str(tmp_path))),
        )
    )
    assert (
        "GreaterThanOrEqual(validfrom,2025-01-20" in pushed_filters
        and "LessThan(validfrom,2025-01-27" in pushed_filters
    )


def test_forecast_date_label_does_not_run_a_model(spark, sample_folder, plan_of):
    assert not find_operators(
        plan_of(forecasts.forecast_date_label(spark, sample_folder)), "Generate"
    )


def test_merge_history_joins_only_duplicate_hours(spark, sample_folder, plan_of):
    plan = plan_of(files.merge_history(spark, sample_folder))
    assert (
        sorted(re.findall(r"Location: .*/staged-([a-z]+)", plan))
        == ["merged"] * 2 + ["repeats"] * 4
    )


def test_day_window_filter_avoids_per_row_calendar_arithmetic(spark, plan_of):
    time_col = add_hours(start_of_day(lit("2025-03-27")), "id").alias("time")
    hourly_df = stage(
        spark.range(24 * 7).select(
            "id", time_col, to_date(lit("2025-03-31")).alias("day")
        ),
        "hours",
    )
    filtered_df = hourly_df.where(is_in_day_window("time", "day", 2, 1))

    assert rows(filtered_df, "id") == [(hour,) for hour in range(48, 120)]
    assert "timestampadd" not in plan_of(filtered_df)
