"""Test series decomposition features against NumPy and pandas reference calculations."""

import numpy as np
import pandas as pd
import pytest

from gridweek.models.features import Features, learn_slopes, with_features
from gridweek.operators.panel import whole
from gridweek.settings import ForecastSpec
from gridweek.sources.series import measured_hours
from tests.support import (
    rows,
    series,
    to_pandas,
    make_weather_driven_series,
    write_tables,
)


@pytest.mark.parametrize(
    "step", [lambda panel: with_features(panel).rows, learn_slopes]
)
def test_plan_uses_one_arrow_eval_and_no_higher_order_functions(
    spark, tmp_path, capsys, step
):
    panel = whole(
        measured_hours(
            spark,
            write_tables(tmp_path, series_hours=make_weather_driven_series(1, 200)),
        )
    ).staged("test")
    step(panel).explain("formatted")
    plan = capsys.readouterr().out
    assert "lambdafunction" not in plan and plan.count(") ArrowEvalPython") == 1


def test_profile_scale_and_anchor_match_reference_values(spark, tmp_path):
    target = 0.3 + np.random.default_rng(0).normal(0, 0.02, 900)
    target[[5, 400, 401, 880]] = np.nan
    folder = write_tables(
        tmp_path, series_hours=series(1, target) + series(2, [1e7 / 3] * 100)
    )
    spec = ForecastSpec(known_covariates=())
    panel = with_features(whole(measured_hours(spark, folder), spec))
    horizon = to_pandas(
        panel.horizon("scale", "n_observed", anchor=Features(spec).anchor),
        "item_id",
        "step",
    )

    profile = pd.Series(target).groupby(np.arange(900) % 24).mean().to_numpy()
    residuals = target - profile[np.arange(900) % 24]
    varying = horizon.query("item_id == 1")
    constant = horizon.query("item_id == 2")
    assert np.allclose(
        varying.scale, np.sqrt(np.pi / 2) * np.nanmean(abs(residuals))
    ) and set(varying.n_observed) == {896}
    assert np.allclose(
        varying.anchor,
        profile[np.arange(900, 900 + 168) % 24] + np.nanmedian(residuals[-168:]),
    )
    assert (constant.scale == 0).all() and (constant.anchor == 1e7 / 3).all()
    assert rows(
        panel.where("item_id = 2").rows.selectExpr("size(array_compact(offsets)) AS n"),
        "n",
    ) == [(0,)]


def test_fits_slopes_for_multiple_covariates_in_one_pass(spark, tmp_path, capsys):
    covariates = ("total_volume", "volume_sun", "volume_land_wind", "volume_sea_wind")
    volumes = np.random.default_rng(0).normal(1e6, 1e5, (4, 1500))
    true_slopes = np.array([1e-7, -2e-7, 3e-7, 0])
    series_rows = series(
        1, np.roll(true_slopes @ volumes, 48), **dict(zip(covariates, volumes))
    )
    spec = ForecastSpec(
        horizon=48, known_covariates=("air_temperature",), past_covariates=covariates
    )
    measured_df = measured_hours(
        spark, write_tables(tmp_path, series_hours=series_rows)
    )
    slopes_df = learn_slopes(whole(measured_df, spec).staged("test"))
    slopes_df.explain("formatted")

    temperature_slope, *slopes = slopes_df.first().learnt_slopes
    assert temperature_slope == 0 and np.allclose(
        slopes, true_slopes, rtol=0, atol=2.5e-8
    )
    assert "lambdafunction" not in capsys.readouterr().out
