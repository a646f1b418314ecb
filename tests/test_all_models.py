"""Test every model type on holdout weeks for accuracy, data leakage, determinism and persistence."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from gridweek.models.base import FORECAST_COLUMNS, forecast, unpivot_forecasts
from gridweek.models.catalog import MODEL_TYPES, prepare_models
from gridweek.models.forecaster import Forecaster
from gridweek.models.shared import SharedModel
from gridweek.operators.panel import Panel, held_out
from gridweek.queries import backtests_sql, forecasts, forecasts_sql, operations
from gridweek.sources.series import measured_hours
from gridweek.storage.model_store import ModelStore
from tests.support import (
    assert_same_rows,
    assert_valid_deciles,
    run_sql,
    series,
    to_pandas,
    write_tables,
)

SHARED_MODEL_NAMES = [
    name
    for name, model_type in MODEL_TYPES.items()
    if issubclass(model_type, SharedModel)
]
KEY_COLUMNS = ["model_name", "item_id", "time"]


def forecast_holdout(panel: Panel, models: list) -> pd.DataFrame:
    return to_pandas(
        unpivot_forecasts(forecast(panel, models), [model.name for model in models]),
        *KEY_COLUMNS
    )


@pytest.fixture(scope="module")
def fitted(spark, sample_folder) -> tuple[Panel, list]:
    return prepare_models(MODEL_TYPES, held_out(measured_hours(spark, sample_folder)))


@pytest.fixture(scope="module")
def backtest(fitted) -> pd.DataFrame:
    return forecast_holdout(*fitted)


def test_every_model_forecasts_every_hour_of_every_fittable_series(
    backtest, sample_folder
):
    columns = ["item_id", "time", "step", "actual"]
    expected = run_sql(sample_folder, backtests_sql.BACKTEST_FORECASTS).query(
        "model_name == 'ets'"
    )[columns]
    assert_valid_deciles(backtest)
    for name in MODEL_TYPES:
        assert_same_rows(backtest.loc[backtest.model_name == name, columns], expected)


def test_trained_models_outperform_baselines_on_sample_data(backtest):
    scored = backtest.query("item_id > 0").dropna(subset="actual")
    mae = (scored["mean"] - scored.actual).abs().groupby(scored.model_name).mean()
    coverage = (
        scored.actual.between(scored.q10, scored.q90).groupby(scored.model_name).mean()
    )

    assert mae["arima"] < mae["seasonal_naive"]
    assert (mae[SHARED_MODEL_NAMES] < mae["regression"]).all() and mae[
        "regression"
    ] < mae["seasonal_naive"]
    assert coverage[[*SHARED_MODEL_NAMES, "arima"]].between(0.65, 0.95).all()


def test_forecasts_are_independent_of_holdout_targets_and_row_order(
    spark, sample_folder, backtest, tmp_path
):
    shuffled = pd.read_parquet(Path(sample_folder) / "series_hours.parquet").sample(
        frac=1, random_state=0
    )
    in_holdout = shuffled.hour_start > shuffled.groupby("item_id").hour_start.transform(
        "max"
    ) - pd.Timedelta(hours=168)
    shuffled.loc[in_holdout, "emissionfactor"] = np.where(
        shuffled.row_id[in_holdout] % 2, 9.0, np.nan
    )
    folder = write_tables(tmp_path, series_hours=shuffled.to_dict("records"))

    result = forecast_holdout(
        *prepare_models(MODEL_TYPES, held_out(measured_hours(spark, folder)))
    )

    assert_same_rows(
        result[[*KEY_COLUMNS, *FORECAST_COLUMNS]],
        backtest[[*KEY_COLUMNS, *FORECAST_COLUMNS]],
    )


def test_model_save_and_load_preserves_forecasts(spark, fitted, backtest, tmp_path):
    panel, models = fitted
    store = ModelStore(spark, str(tmp_path))
    with store.saving("shared") as version:
        for model in models:
            if model.name in SHARED_MODEL_NAMES:
                model.save(version)

    reloaded = forecast_holdout(
        panel,
        [MODEL_TYPES[name].load(store.open("shared")) for name in SHARED_MODEL_NAMES],
    )

    expected = backtest[backtest.model_name.isin(SHARED_MODEL_NAMES)].reset_index(
        drop=True
    )
    pd.testing.assert_frame_equal(reloaded, expected, rtol=1e-14, atol=0)


def test_ensemble_save_and_load_preserves_forecasts(
    spark, sample_folder, fitted, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    panel = fitted[0]
    forecaster = Forecaster.fit(
        measured_hours(spark, sample_folder), ["seasonal_naive", "regression"]
    )
    forecaster.save(store)
    assert all(forecaster.weights.values())
    assert_same_rows(
        to_pandas(Forecaster.load(store).predict(panel)),
        to_pandas(forecaster.predict(panel)),
    )


def test_shared_models_handle_constant_target_and_null_covariate(spark, tmp_path):
    folder = write_tables(
        tmp_path, series_hours=series(1, [0.25] * 300, air_temperature=None)
    )
    result = forecast_holdout(
        *prepare_models(SHARED_MODEL_NAMES, held_out(measured_hours(spark, folder)))
    )
    assert len(result) == 168 * len(SHARED_MODEL_NAMES) and (
        result[list(FORECAST_COLUMNS)] == 0.25
    ).all(axis=None)


@pytest.mark.parametrize("query", [forecasts.forecast_neural, operations.model_store])
def test_forecasts_series_with_future_covariates_and_reports_skipped_series(
    spark, sample_folder, tmp_path, query
):
    result = to_pandas(query(spark, sample_folder, str(tmp_path)))
    columns = ["item_id", "time", "step"]
    expected = run_sql(sample_folder, forecasts_sql.FORECAST_REGRESSION)
    skipped = pd.read_parquet(next(tmp_path.glob("*/skipped_series")))
    all_item_ids = run_sql(
        sample_folder, "SELECT DISTINCT item_id FROM series_hours"
    ).item_id

    assert_valid_deciles(result)
    assert_same_rows(result[columns], expected[columns])
    assert (
        result.merge(expected, on=columns)[["mean_x", "mean_y"]].corr().iloc[0, 1] > 0.9
    )
    assert (
        sorted(skipped.item_id) == sorted(set(all_item_ids) - set(result.item_id)) != []
    )


@pytest.mark.parametrize(
    "query", [forecasts.forecast_direct, forecasts.forecast_global_recursive]
)
def test_standalone_shared_model_matches_multi_model_backtest(
    spark, sample_folder, backtest, query
):
    result = to_pandas(query(spark, sample_folder))
    model_name = query.__name__.removeprefix("forecast_")
    assert_same_rows(
        result, backtest.loc[backtest.model_name == model_name, result.columns]
    )


def test_unknown_model_type_raises(fitted):
    with pytest.raises(ValueError, match="prophecy"):
        prepare_models(["ets", "prophecy"], fitted[0])
