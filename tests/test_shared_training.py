"""Test that the shared models learn non-linear effects, stop early, and are invariant to input partitioning."""

from functools import partial

import numpy as np
import pytest

from gridweek.models.base import forecast, unpivot_forecasts
from gridweek.models.direct import Direct
from gridweek.models.features import materialize_features
from gridweek.models.global_recursive import GlobalRecursive
from gridweek.models.neural import Neural
from gridweek.models.shared import EarlyStopping, build_training_examples
from gridweek.operators.panel import Panel, held_out
from gridweek.settings import WEEK_AHEAD
from gridweek.sources.series import measured_hours
from gridweek.storage.workspace import concurrently, stage
from tests.support import assert_same_rows, series, to_pandas, write_tables

# Raise min_gain for the network: on this low-noise data it would keep improving marginally for a hundred rounds.
STOPPING_BY_MODEL = {
    Direct: EarlyStopping(),
    GlobalRecursive: EarlyStopping(),
    Neural: EarlyStopping(min_gain=0.05),
}


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory) -> Panel:
    """Build series with a V-shaped temperature response, which a linear profile cannot fit, plus a few outliers."""
    rng, input_rows = np.random.default_rng(0), []
    for item in range(12):
        temperature = rng.uniform(0, 20, 900)
        target = 0.3 + 0.01 * abs(temperature - 10) + rng.normal(0, 0.003, 900)
        target[rng.integers(0, 700)] += 1
        input_rows += series(item, target, air_temperature=temperature)
    folder = write_tables(tmp_path_factory.mktemp("curved"), series_hours=input_rows)
    return materialize_features(held_out(measured_hours(spark, folder)))


@pytest.fixture(scope="module")
def examples(panel):
    return build_training_examples(panel, STOPPING_BY_MODEL)


@pytest.fixture(scope="module")
def fitted(panel, examples):
    return forecast_holdout(panel, examples)


def forecast_holdout(panel: Panel, examples):
    fit_tasks = (
        partial(model_cls.fit, examples, WEEK_AHEAD, stopping)
        for model_cls, stopping in STOPPING_BY_MODEL.items()
    )
    models = concurrently(panel.rows.sparkSession, *fit_tasks)
    return to_pandas(
        unpivot_forecasts(
            forecast(panel, models), [model_cls.name for model_cls in STOPPING_BY_MODEL]
        )
    )


def test_trained_models_beat_untrained_baselines_on_non_linear_effect(panel, fitted):
    def mae(predictions):
        return (
            (predictions["mean"] - predictions.actual)
            .abs()
            .groupby(predictions.model_name)
            .mean()
        )

    assert (mae(fitted) < 0.4 * mae(forecast_holdout(panel, None))).all()


def test_outliers_in_training_examples_are_not_clipped(examples):
    assert examples.selectExpr("max(surprise)").first()[0] > 20


def test_repartitioning_examples_does_not_change_forecasts(panel, examples, fitted):
    assert_same_rows(
        forecast_holdout(panel, stage(examples.repartition(32), "shuffled")), fitted
    )


def test_early_stopping_uses_validation_loss_and_warns_at_max_rounds(caplog):
    losses = [1.0, 0.5, 0.6, 0.4, 0.45, 0.3999, 0.41, 0.1]
    assert EarlyStopping().best_of(enumerate(losses), "toy") == 5 and not caplog.text
    assert (
        EarlyStopping(max_rounds=3).best_of(enumerate(losses), "toy") == 3
        and "still improving" in caplog.text
    )
