"""Tests for forecasters with custom specs and for the benefit of long history over a short context window."""

import numpy as np
import pandas as pd
import pytest

from gridweek.models.forecaster import Forecaster
from gridweek.operators.panel import build_forecast_panel, held_out
from gridweek.plans import prediction
from gridweek.queries import backtests_sql, series_sql, trials
from gridweek.settings import ForecastSpec
from gridweek.sources.series import announced_hours, measured_hours
from gridweek.storage.model_store import ModelStore
from gridweek.storage.workspace import concurrently
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    assert_valid_deciles,
    run_sql,
    series,
    to_pandas,
    make_weather_driven_series,
    write_tables,
)

WINDOW_COLUMNS = ["item_id", "time", "step", "actual"]


def mae(forecasts: pd.DataFrame, column: str = "mean") -> float:
    return (forecasts[column] - forecasts.actual).abs().mean()


def run_regression_backtest(folder: str) -> pd.DataFrame:
    return run_sql(folder, backtests_sql.BACKTEST_FORECASTS).query(
        "model_name == 'regression'"
    )


def test_two_day_production_model_is_saved_with_its_spec(
    spark, sample_folder, tmp_path, reports
):
    forecasts = to_pandas(
        trials.train_custom_forecaster(spark, sample_folder, model_folder=str(tmp_path))
    )

    assert_valid_deciles(forecasts)
    assert {tuple(sorted(steps)) for _, steps in forecasts.groupby("item_id").step} == {
        tuple(range(1, 49))
    }
    actuals = (
        run_sql(sample_folder, series_sql.MEASURED_HOURS)
        .set_index(["item_id", "time"])
        .total_volume
    )
    baseline_times = forecasts.time - pd.to_timedelta(np.ceil(forecasts.step / 24), "D")
    np.testing.assert_array_equal(
        forecasts.actual, actuals.reindex([forecasts.item_id, forecasts.time])
    )
    with_baseline = forecasts.assign(
        repeated=actuals.reindex([forecasts.item_id, baseline_times]).to_numpy()
    ).dropna()
    assert mae(with_baseline) < mae(with_baseline, "repeated")

    forecaster = Forecaster.load(ModelStore(spark, str(tmp_path)))
    assert forecaster.spec == trials.PRODUCTION_TWO_DAYS_AHEAD
    with pytest.raises(ValueError, match="total_volume"):
        forecaster.predict(held_out(measured_hours(spark, sample_folder)))
    with pytest.raises(ValueError, match="daily job"):
        prediction.predict(
            spark, sample_folder, RUN_DATE, str(tmp_path), str(tmp_path), reports
        )


def test_forecast_learns_covariate_effect_from_before_context_window(spark, tmp_path):
    rng = np.random.default_rng(0)
    input_rows = series(9, [0.4] * 30 + [None] * 900, air_temperature=None)
    for item_id, slope in ((1, 0.01), (2, -0.01)):
        temperature = rng.uniform(0, 20, 1500)
        temperature[-168 - 672 : -168] = 10
        target = 0.4 + slope * temperature + rng.normal(0, 0.003, 1500)
        input_rows += series(item_id, target, air_temperature=temperature)
    folder = write_tables(tmp_path, series_hours=input_rows)

    forecasts = to_pandas(trials.forecast_from_long_history(spark, folder))

    assert_valid_deciles(forecasts)
    assert_same_rows(
        forecasts[WINDOW_COLUMNS], run_regression_backtest(folder)[WINDOW_COLUMNS]
    )
    assert (
        mae(forecasts) < 0.005
        and mae(forecasts, "runup_only_mean") > 0.04
        and forecasts.runup_only_mean.notna().all()
    )


def test_past_covariate_is_lagged_one_week_without_leaking_horizon_values(
    spark, tmp_path
):
    def run_forecast(horizon_volume: float | None) -> tuple[pd.DataFrame, str]:
        rng, input_rows = np.random.default_rng(1), []
        for item_id in range(3):
            volume = rng.uniform(500, 1500, 7 * 168)
            input_rows += series(
                item_id,
                volume[:-168] / 2000,
                total_volume=[*volume[168:-168], *[horizon_volume] * 168],
            )
        folder = write_tables(tmp_path / str(horizon_volume), series_hours=input_rows)
        return to_pandas(trials.forecast_with_past_covariates(spark, folder)), folder

    forecasts, folder = run_forecast(None)
    assert_valid_deciles(forecasts)
    assert mae(forecasts) < 0.3 * mae(run_regression_backtest(folder))
    assert_same_rows(run_forecast(1e9)[0], forecasts)


def test_special_column_names_do_not_affect_fit_save_load_or_predict(spark, tmp_path):
    all_series = [
        make_weather_driven_series(item_id, 768, total_volume=np.arange(768.0) % 31)
        for item_id in range(1, 5)
    ]
    past_rows, future_rows = (
        [row for item_rows in all_series for row in item_rows[split]]
        for split in (slice(600), slice(600, None))
    )
    folder = write_tables(
        tmp_path / "data", series_hours=past_rows, covariate_hours=future_rows
    )
    plain_names = [
        "emissionfactor",
        "volume_sun",
        "air_temperature",
        "volume_land_wind",
        "volume_sea_wind",
        "total_volume",
    ]
    special_names = [
        "kg `CO2`/kWh",
        "hour",
        "level",
        "volume_land-wind",
        "measured",
        "a.b",
    ]

    def train_and_forecast(names: list[str]) -> tuple[pd.DataFrame, pd.DataFrame]:
        spec = ForecastSpec(
            names[0],
            known_covariates=(*names[1:5], "weekend"),
            past_covariates=(names[5],),
        )
        column_mapping = dict(zip(plain_names, names))
        history_df, future_df = (
            read(spark, folder).withColumnsRenamed(column_mapping)
            for read in (measured_hours, announced_hours)
        )
        store = ModelStore(spark, str(tmp_path / names[1]))
        Forecaster.fit(
            history_df, ["recursive", "direct", "global_recursive", "neural"], spec
        ).save(store)
        loaded = Forecaster.load(store)
        assert loaded.spec == spec
        return to_pandas(
            loaded.predict(build_forecast_panel(history_df, future_df, spec))
        ), to_pandas(loaded.leaderboard)

    for result_pair in zip(
        *concurrently(
            spark,
            lambda: train_and_forecast(special_names),
            lambda: train_and_forecast(plain_names),
        )
    ):
        assert_same_rows(*result_pair)
