"""Tests that an incrementally updated regression matches a full refit on the entire history."""

from datetime import datetime
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from gridweek import cli
from gridweek.models import regression
from gridweek.models.running_regression import IncrementalRegression
from gridweek.operators.panel import whole
from gridweek.settings import WEEK_AHEAD, WITHOUT_COVARIATES, ForecastSpec
from gridweek.sources.series import measured_hours
from gridweek.storage import model_store
from gridweek.storage.reports import Reports
from tests.support import (
    MONDAY,
    hours,
    rows,
    series,
    to_pandas,
    make_weather_driven_series,
    write_tables,
)

LOAD_STARTS = [
    datetime.min,
    *(MONDAY + hours(hour) for hour in (30, 300, 324, 2500)),
    datetime.max,
]


def history() -> list[dict]:
    late_start_values = [None] * 310 + list(np.linspace(0.2, 0.7, 90))
    long_series = make_weather_driven_series(4, 3000)
    return [
        *make_weather_driven_series(1, 400),
        *make_weather_driven_series(2, 400, air_temperature=late_start_values),
        *make_weather_driven_series(3, 400, emissionfactor=late_start_values),
        *long_series[:20] + long_series[100:290] + long_series[2900:],
        *make_weather_driven_series(5, 400, volume_sea_wind=None, air_temperature=0.1),
        *make_weather_driven_series(6, 100),
        *make_weather_driven_series(7, 47, start=MONDAY + hours(290)),
        *series(8, [0.5], datetime(1969, 12, 28, 5))
        + make_weather_driven_series(8, 400, volume_sea_wind=1e9),
    ]


@pytest.mark.parametrize(
    "spec",
    [
        WEEK_AHEAD,
        WITHOUT_COVARIATES,
        ForecastSpec("air_temperature", known_covariates=("land.wind",)),
    ],
)
def test_incremental_update_matches_full_refit_using_only_new_batch(
    spark, tmp_path, spec
):
    def make_batch(start: datetime, end: datetime):
        records = [row for row in history() if start <= row["hour_start"] < end]
        folder = write_tables(
            tmp_path / f"{start:%Y%j%H}-{end:%Y%j%H}", series_hours=records
        )
        return measured_hours(spark, folder).withColumnRenamed(
            "volume_land_wind", "land.wind"
        )

    for start, end in pairwise(LOAD_STARTS):
        updated = IncrementalRegression(spark, str(tmp_path / "model"), spec).update(
            make_batch(start, end), Reports(spark)
        )
        refit = to_pandas(
            regression.fit(whole(make_batch(datetime.min, end), spec)), "item_id"
        )
        np.testing.assert_allclose(
            to_pandas(updated, "item_id")[refit.columns], refit, rtol=1e-9, atol=1e-14
        )

    assert list(refit.item_id) == [1, 2, 3, 4, 5, 6, 8]
    state = pq.read_table(tmp_path / "model" / "version-00000005" / "state")
    assert state.num_rows == 8 and not any(
        field.type.num_fields for field in state.schema
    )


def test_corrections_match_full_refit_using_only_history_of_affected_series(
    spark, tmp_path
):
    def make_batch(name: str, records: list[dict]):
        return measured_hours(
            spark, write_tables(tmp_path / name, series_hours=records)
        )

    by_item = {
        item_id: make_weather_driven_series(item_id, 200) for item_id in range(1, 6)
    }
    first_batch = (
        by_item[1][:150]
        + by_item[2][:60]
        + by_item[2][90:150]
        + by_item[3][10:150]
        + by_item[4][:150]
        + by_item[5][:150]
    )
    restated = series(1, [9.0], MONDAY + hours(70)) + series(
        4, [None], MONDAY + hours(149), air_temperature=None
    )
    second_batch = (
        restated
        + by_item[1][150:]
        + by_item[2][75:76]
        + by_item[3][:1]
        + by_item[5][150:180]
        + make_weather_driven_series(6, 60)
    )
    model = IncrementalRegression(spark, str(tmp_path / "model"))
    model.update(make_batch("first", first_batch), Reports(spark))

    pending_records = by_item[2][150:]
    history_df = make_batch("history", first_batch + pending_records).where(
        "item_id <> 5"
    )
    model.update(make_batch("second", second_batch), Reports(spark), history_df)
    unreadable_df = history_df.where(raise_error("the history was read").isNull())
    updated = model.update(
        make_batch("third", by_item[5][180:]), Reports(spark), unreadable_df
    )

    refit = to_pandas(
        regression.fit(
            whole(make_batch("all", first_batch + second_batch + by_item[5][180:]))
        ),
        "item_id",
    )
    np.testing.assert_allclose(
        to_pandas(updated, "item_id")[refit.columns], refit, rtol=1e-9, atol=1e-14
    )
    assert list(refit.n_hours) == [200, 150, 150, 150, 200, 60]


def test_cli_applies_restated_day_with_correct_flag(spark, tmp_path):
    records = make_weather_driven_series(1, 96)
    model_dir = str(tmp_path / "model")
    original_dir = write_tables(tmp_path / "before", series_hours=records)
    restated_dir = write_tables(
        tmp_path / "after", series_hours=records + series(1, [9.0], MONDAY + hours(30))
    )
    cli.main(["update", "--data-folder", original_dir, "--model-folder", model_dir])

    date_args = ["--start", "2024-03-05", "--end", "2024-03-06"]
    cli.main(
        [
            "update",
            "--data-folder",
            restated_dir,
            "--model-folder",
            model_dir,
            *date_args,
            "--correct",
        ]
    )

    refit = regression.fit(whole(measured_hours(spark, restated_dir)))
    assert IncrementalRegression(spark, model_dir).parameters().select(
        refit.columns
    ).first() == pytest.approx(refit.first())


def test_interrupted_or_repeated_update_does_not_double_count_hours(
    spark, tmp_path, monkeypatch, reports
):
    folder = write_tables(
        tmp_path / "data", series_hours=make_weather_driven_series(1, 96)
    )
    model_dir = str(tmp_path / "model")
    model = IncrementalRegression(spark, model_dir)
    cli.main(
        [
            "update",
            "--data-folder",
            folder,
            "--model-folder",
            model_dir,
            "--end",
            "2024-03-07",
        ]
    )

    def interrupt_commit(*_: object) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(model_store, "commit_version", interrupt_commit)
        model.update(measured_hours(spark, folder), Reports(spark))
    assert rows(model.parameters(), "n_hours") == [(72,)]

    params = model.update(measured_hours(spark, folder), reports).first()
    assert (params.n_hours, params.last_time) == (96, MONDAY + hours(95)) and reports[
        "hours_already_counted"
    ].count() == 72
    assert model.update(measured_hours(spark, folder), Reports(spark)).first()[
        2:
    ] == pytest.approx(params[2:], rel=1e-12)
    with pytest.raises(ValueError, match="fitted for"):
        IncrementalRegression(spark, model_dir, WITHOUT_COVARIATES).update(
            measured_hours(spark, folder), Reports(spark)
        )
