"""Test estimating production forecast errors from forecast revisions and widening prediction intervals to match."""

from dataclasses import replace
from datetime import date, timedelta
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from gridweek import cli
from gridweek.functions.codes import FORECAST, PRODUCTION_SOURCES, TYPE_CODES
from gridweek.models.covariate_errors import CovariateErrors, widened
from gridweek.models.forecaster import Forecaster
from gridweek.operators import forecast_issues
from gridweek.operators.panel import build_forecast_panel
from gridweek.plans import band_calibration, training
from gridweek.settings import DECILES
from gridweek.sources.readings import read_reading_log
from gridweek.sources.series import announced_hours, measured_hours
from gridweek.storage.model_store import ModelStore
from tests.support import (
    MIX_HEADER,
    MONDAY,
    VOLUME_HEADER,
    assert_valid_deciles,
    make_energy_file,
    hours,
    reading,
    rows,
    to_pandas,
    make_weather_driven_series,
    write_tables,
)

FIRST_DAY, PER_DAY = 0.05, 0.03
DECILE_Z_SCORES = np.array([NormalDist().inv_cdf(level) for level in DECILES.values()])
COMPARISON_COLUMNS = (
    "covariate",
    "lead_day",
    "against_day",
    "n_hours",
    "bias",
    "distance",
)


def make_noisy_forecast(volumes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Simulate a forecast of up to a week of hourly volumes, with relative error that grows by lead day."""
    return volumes * rng.normal(
        1, FIRST_DAY + PER_DAY * (np.arange(len(volumes)) // 24)
    )


def download(item_id: int, day: int, volumes: dict, prefix: str = "wind") -> dict:
    lines = (
        f"uur,{MONDAY + hours(24 * day + hour)},{volume}"
        for hour, volume in volumes.items()
    )
    return make_energy_file(
        item_id, f"{prefix}-uur-voorspelling ({day}).csv", VOLUME_HEADER, *lines
    )


def test_each_download_is_compared_with_latest_forecast_per_hour(
    spark, tmp_path, reports
):
    files = [
        download(1, 0, {0: 5, 24: 100, 48: 10, 49: 0, 50: -1, 51: "n/a", 168: 7}),
        download(1, 1, {0: 1, 24: 1}),
        download(1, 1, {0: 300, 24: 20}),
        download(1, 2, {0: 30, 1: 0, 2: 9, 3: 9, 120: 9}),
        download(2, 2, {0: 999}),
        make_energy_file(1, "zon-uur-voorspelling.csv", "<html>"),
    ]
    revisions = training.compute_forecast_revisions(
        spark, write_tables(tmp_path, energy_files=files), reports
    )

    assert rows(revisions, *COMPARISON_COLUMNS) == [
        ("volume_land_wind", 2, 1, 2, -420 / 450, 420 / 450),
        ("volume_land_wind", 3, 1, 1, -1, 1),
    ]
    assert rows(reports["rejected_forecast_lines"], "reason") == [
        ("no column validfrom (UTC)",)
    ]
    assert (
        CovariateErrors.fit(revisions)
        == CovariateErrors.fit(revisions.limit(0))
        == CovariateErrors()
    )


def test_recovers_simulated_errors_from_downloads_alone_despite_outlier(
    spark, tmp_path, reports
):
    rng, files = np.random.default_rng(0), []
    for item_id in range(40):
        actuals = rng.uniform(1, 2, 240) * 10 ** (item_id % 6)
        files += [
            download(
                item_id,
                day,
                dict(enumerate(make_noisy_forecast(actuals[24 * day :][:168], rng))),
            )
            for day in (0, 1, 3)
        ]
    files.append(download(0, 0, {0: 1, 100: 1e300}))

    revisions = training.compute_forecast_revisions(
        spark, write_tables(tmp_path, energy_files=files), reports
    )

    assert CovariateErrors.fit(revisions).growth == {
        "volume_land_wind": pytest.approx([FIRST_DAY, PER_DAY], rel=0.1)
    }


def test_calibration_uses_measurements_landed_before_cutoff_and_preserves_models(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    readings = []
    cutoff = MONDAY + hours(96)
    for item_id in range(30):
        actuals = rng.uniform(100, 200, 168)
        for hour, (volume, forecast) in enumerate(
            zip(actuals, make_noisy_forecast(actuals, rng))
        ):
            reading_key = item_id, TYPE_CODES["sun"], MONDAY + hours(hour)
            readings += [
                reading(*reading_key, 1.0, MONDAY + hours(1), classification=FORECAST),
                reading(
                    *reading_key, forecast, MONDAY + hours(2), classification=FORECAST
                ),
                reading(*reading_key, volume, MONDAY + hours(hour + 1)),
                reading(*reading_key, 1.0, cutoff + hours(hour)),
            ]
    folder = write_tables(
        tmp_path / "data",
        grid_readings=readings,
        series_hours=make_weather_driven_series(1, 400),
    )
    model_folder = str(tmp_path / "model")
    initial_errors = CovariateErrors({"volume_sun": [1, 1], "volume_green": [0.1, 0]})
    store = ModelStore(spark, model_folder)
    replace(
        Forecaster.fit(measured_hours(spark, folder), ["regression"]),
        covariate_errors=initial_errors,
    ).save(store)
    coefficients = Forecaster.load(store).by_series["coefficients"].collect()

    assert (
        band_calibration.calibrate(spark, folder, model_folder, end=date(2020, 1, 1))
        == initial_errors
    )
    assert len(list((tmp_path / "model").glob("version-*"))) == 1
    cli.main(
        [
            "calibrate",
            "--data-folder",
            folder,
            "--model-folder",
            model_folder,
            "--end",
            str(cutoff.date()),
        ]
    )

    calibrated = Forecaster.load(store)
    expected_growth = pytest.approx([FIRST_DAY, PER_DAY], rel=0.1)
    assert calibrated.covariate_errors.growth == {
        "volume_sun": expected_growth,
        "volume_green": [0.1, 0],
    }
    assert calibrated.by_series["coefficients"].collect() == coefficients


def test_total_is_compared_only_when_all_sources_are_non_null(spark, tmp_path):
    valid_time = MONDAY + timedelta(2)
    codes = [TYPE_CODES[source] for source in PRODUCTION_SOURCES]
    readings = [
        reading(1, code, valid_time, 30.0, MONDAY, classification=FORECAST)
        for code in codes
    ]
    readings += [
        reading(
            1, code, valid_time, 9.0, valid_time + timedelta(1), classification=FORECAST
        )
        for code in codes
    ]
    readings += [
        reading(1, code, valid_time, volume, valid_time)
        for code, volume in zip(codes, (None, 10.0, 50.0))
    ] * 2
    issues = forecast_issues.issues_from_log(
        read_reading_log(spark, write_tables(tmp_path, grid_readings=readings))
    )

    assert rows(forecast_issues.compute_revisions(issues), *COMPARISON_COLUMNS) == [
        ("volume_land_wind", 3, 0, 1, 1, 1),
        ("volume_sea_wind", 3, 0, 1, -0.5, 0.5),
        ("volume_wind", 3, 0, 1, 0, 0),
    ]


def test_widening_is_exact_for_normal_distribution_and_preserves_decile_order(spark):
    deciles = np.array(
        [
            1 + 0.3 * DECILE_Z_SCORES,
            np.exp(DECILE_Z_SCORES),
            np.exp(DECILE_Z_SCORES),
            np.full(9, 2.0),
        ]
    )
    inputs = pd.DataFrame(deciles, columns=list(DECILES)).assign(
        mean=1.5, case=range(4), variance=[0.16, 0.16, 0, 1]
    )

    result = to_pandas(widened(spark.createDataFrame(inputs), "variance"), "case")

    normal, skewed, no_added_variance, zero_width = result[list(DECILES)].to_numpy()
    assert normal == pytest.approx(
        1 + 0.5 * DECILE_Z_SCORES
    ) and zero_width == pytest.approx(2 + DECILE_Z_SCORES)
    assert (
        list(no_added_variance) == list(deciles[2])
        and skewed[8] - skewed[4] > skewed[4] - skewed[0] > 1 - deciles[1, 0]
    )
    assert result.q50.equals(inputs.q50) and result["mean"].equals(inputs["mean"])
    assert_valid_deciles(result)


@pytest.mark.parametrize("model", ["regression", "direct"])
def test_widened_intervals_reach_nominal_coverage_per_lead_day_with_forecast_covariates(
    spark, tmp_path, model
):
    rng, history, holdout, future_covariates = np.random.default_rng(2), [], [], []
    for item_id in range(1, 41):
        series_rows = make_weather_driven_series(item_id, 1176)
        history, holdout = history + series_rows[:-168], holdout + series_rows[-168:]
        future_covariates += [
            row
            | {
                name: row[name] * noise_factor
                for name in ("volume_sun", "volume_land_wind")
            }
            for row, noise_factor in zip(
                series_rows[-168:], make_noisy_forecast(np.ones(168), rng)
            )
        ]
    too_short = make_weather_driven_series(-1, 10)
    without_green = make_weather_driven_series(-2, 400, volume_sun=None)
    folder = write_tables(
        tmp_path,
        series_hours=history + too_short + without_green,
        covariate_hours=future_covariates,
    )
    measured_df = measured_hours(spark, folder)
    errors = CovariateErrors(
        {"volume_green": [FIRST_DAY, PER_DAY], "volume_sun": [9, 9]}
    )
    forecaster = replace(Forecaster.fit(measured_df, [model]), covariate_errors=errors)
    panel = build_forecast_panel(measured_df, announced_hours(spark, folder))

    baseline, adjusted = (
        to_pandas(predict(panel).drop("actual"), "item_id", "time")
        for predict in (forecaster.predict, forecaster.predict_from_forecasts)
    )

    def daily_coverage(forecasts: pd.DataFrame) -> pd.Series:
        scored = forecasts.merge(
            pd.DataFrame(holdout).rename(columns={"hour_start": "time"})
        )
        return (
            scored.emissionfactor.between(scored.q10, scored.q90)
            .groupby((scored.step - 1) // 24)
            .mean()
        )

    assert daily_coverage(baseline)[6] < 0.6
    assert (
        0.78 <= daily_coverage(adjusted).mean() <= 0.82
        and daily_coverage(adjusted).between(0.75, 0.85).all()
    )
    assert baseline["mean"].equals(adjusted["mean"]) and baseline.query(
        "item_id < 0"
    ).equals(adjusted.query("item_id < 0"))
    assert_valid_deciles(adjusted)


def test_training_without_forecast_downloads_warns_and_skips_widening(
    spark, tmp_path, reports, caplog
):
    (tmp_path / "downloads").mkdir()
    (tmp_path / "downloads/electriciteitsmix-2024-uur-data.csv").write_text(
        f"{MIX_HEADER}\nuur,{MONDAY},1,0.3\n"
    )

    training.train(
        spark,
        str(tmp_path / "downloads"),
        str(tmp_path / "model"),
        reports,
        candidates=["theta"],
    )

    assert (
        Forecaster.load(ModelStore(spark, str(tmp_path / "model"))).covariate_errors
        == CovariateErrors()
    )
    assert "calibrate the bands" in caplog.text
