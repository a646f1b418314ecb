"""Tests that gap compression makes memory scale with row count rather than time span, without changing results."""

from datetime import datetime

import numpy as np
import pytest

from gridweek.models.base import forecast, unpivot_forecasts
from gridweek.models.catalog import MODEL_TYPES, prepare_models
from gridweek.models.forecaster import Forecaster
from gridweek.operators import long_gaps
from gridweek.operators.panel import held_out, whole
from gridweek.queries import forecasts
from gridweek.queries import series as series_queries
from gridweek.settings import WEEK_AHEAD, ForecastSpec
from gridweek.sources.series import measured_hours
from gridweek.storage.workspace import concurrently
from tests.support import (
    MONDAY,
    assert_same_rows,
    hours,
    rows,
    series,
    to_pandas,
    make_weather_driven_series,
    write_tables,
)


@pytest.fixture(scope="module")
def gapped_folder(tmp_path_factory) -> str:
    """Write series with long gaps at the start, middle and end, plus one gap just long enough to be compressed."""
    records = [
        *series(1, [0.9], MONDAY - hours(2500), volume_sun=40.0),
        *make_weather_driven_series(1, 400),
        *(
            row
            for start in (0, 1500, 3411)
            for row in make_weather_driven_series(2, 230, start=MONDAY + hours(start))
        ),
        *make_weather_driven_series(3, 300),
        *series(3, [0.1], MONDAY + hours(2222)),
        *series(4, [0.2], MONDAY - hours(7 * 168)),
        *make_weather_driven_series(4, 300),
    ]
    return write_tables(tmp_path_factory.mktemp("gaps"), series_hours=records)


@pytest.mark.parametrize(
    ("spec", "names"),
    [
        (WEEK_AHEAD, list(MODEL_TYPES)),
        (ForecastSpec(horizon=48, past_covariates=("volume_sun",)), ["direct"]),
    ],
)
def test_forecasts_match_with_and_without_gap_compression(
    spark, gapped_folder, monkeypatch, spec, names
):
    compressed = held_out(measured_hours(spark, gapped_folder), spec)
    monkeypatch.setattr(long_gaps, "RUNUP", 168 * 10**6)
    uncompressed = held_out(measured_hours(spark, gapped_folder), spec)
    assert (
        compressed.rows.where("n_hours < span").count() >= 3
        and uncompressed.rows.where("n_hours < span").isEmpty()
    )

    def make_forecast_task(panel):
        return lambda: to_pandas(
            unpivot_forecasts(forecast(*prepare_models(names, panel)), names)
        )

    assert_same_rows(
        *concurrently(
            spark, make_forecast_task(compressed), make_forecast_task(uncompressed)
        )
    )


def test_outlier_timestamp_in_year_one_trains_with_bounded_memory(spark, tmp_path):
    records = (
        series(1, [0.5], datetime(1, 1, 1))
        + make_weather_driven_series(1, 900)
        + make_weather_driven_series(2, 900)
    )
    hourly_df = measured_hours(spark, write_tables(tmp_path, series_hours=records))
    span = (MONDAY - datetime(1, 1, 1)) // hours(1) + 900

    assert rows(
        whole(hourly_df).rows.selectExpr("span", "size(target) < 2100 AS small"),
        "span",
        "small",
    ) == [
        (900, True),
        (span, True),
    ]
    leaderboard = to_pandas(Forecaster.fit(hourly_df).leaderboard)
    assert list(leaderboard.n_series) == [2] * 7 and np.isfinite(leaderboard.wql).all()


def test_multi_year_gap_is_expanded_to_one_row_per_hour(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        series_hours=series(1, [0.5]) + series(1, [0.6], MONDAY + hours(200_000)),
    )
    for query in (series_queries.regularize_hourly, series_queries.fill_missing):
        stats = (
            query(spark, folder)
            .selectExpr("count(*)", "count(DISTINCT time)", "min(time)", "max(time)")
            .first()
        )
        assert tuple(stats) == (200_001, 200_001, MONDAY, MONDAY + hours(200_000))
