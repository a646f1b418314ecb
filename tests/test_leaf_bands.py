"""Tests for the boosted trees' prediction intervals, fitted to residuals on hours held out from the profiles."""

import numpy as np
import pandas as pd
import pytest

from gridweek.models.base import forecast_single_model
from gridweek.models.catalog import prepare_models
from gridweek.models.direct import Direct
from gridweek.models.features import Features, rehearsals, with_features
from gridweek.models.leaf_bands import LeafBands
from gridweek.operators.panel import PackedSeries, held_out, whole
from gridweek.settings import DECILES, RUNUP, WEEK_AHEAD
from gridweek.sources.series import measured_hours
from tests.support import (
    assert_same_rows,
    assert_valid_deciles,
    series,
    to_pandas,
    write_tables,
)

QUANTILE_LEVELS = np.array(list(DECILES.values()))


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write series with right-skewed noise that is five times as large in warm hours as in cold hours."""
    rng, records = np.random.default_rng(0), []
    for item_id in range(50):
        temperature = rng.uniform(0, 20, 1200)
        noise = (rng.exponential(size=1200) - 1) * np.where(
            temperature > 10, 0.05, 0.01
        )
        records += series(item_id, 0.4 + noise, air_temperature=temperature)
    return write_tables(tmp_path_factory.mktemp("skewed"), series_hours=records)


def pinball(forecasts: pd.DataFrame) -> float:
    errors = forecasts[["actual"]].to_numpy() - forecasts[list(DECILES)].to_numpy()
    return np.maximum(QUANTILE_LEVELS * errors, (QUANTILE_LEVELS - 1) * errors).mean()


def test_holdout_intervals_reach_nominal_coverage_in_low_and_high_noise_hours(
    spark, folder
):
    panel, (model,) = prepare_models(
        ["direct"], held_out(measured_hours(spark, folder))
    )
    forecasts, baseline = (
        to_pandas(forecast_single_model(panel, variant))
        for variant in (model, Direct(model.trees))
    )
    is_warm = (
        forecasts.merge(
            to_pandas(measured_hours(spark, folder)), "left"
        ).air_temperature
        > 10
    )
    covered = forecasts.actual.between(forecasts.q10, forecasts.q90)
    width = (forecasts.q90 - forecasts.q10).groupby(is_warm).mean()

    assert_valid_deciles(forecasts)
    assert (
        0.78 <= covered.mean() <= 0.82
        and covered.groupby(is_warm).mean().between(0.77, 0.83).all()
    )
    assert [
        (forecasts.actual < forecasts[decile]).mean() for decile in DECILES
    ] == pytest.approx(QUANTILE_LEVELS, abs=0.04)
    assert width[True] > 2.5 * width[False] and pinball(forecasts) < 0.95 * pinball(
        baseline
    )


def test_leaf_deciles_match_leaf_residuals_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    samples = pd.DataFrame(
        {"lead": rng.normal(size=6000), "noise": rng.normal(size=6000)}
    )
    samples = spark.createDataFrame(
        samples.assign(error=rng.standard_t(2, 6000) * np.exp(samples.lead))
    )
    bands, repartitioned_bands = (
        LeafBands.fit(samples.repartition(n), ["lead", "noise"], min_leaf_hours=1000)
        for n in (1, 7)
    )

    assigned = to_pandas(bands.apply(samples).select("leaf", "error", "error_deciles"))
    assert assigned.leaf.nunique() > 2 and bands.deciles == repartitioned_bands.deciles
    for _, group in assigned.groupby("leaf"):
        np.testing.assert_allclose(
            group.error_deciles.iloc[0],
            group.error.quantile(QUANTILE_LEVELS),
            rtol=0.003,
            atol=0.003,
        )


def test_backtest_features_match_point_in_time_features_at_each_origin(spark, folder):
    hourly_df = measured_hours(spark, folder).where("item_id < 3")
    features = Features(WEEK_AHEAD)
    exprs = {
        "actual": "actual[t]",
        "anchor": features.anchor,
        **features.in_advance,
        **features.doubts,
    }
    folds = PackedSeries.of(hourly_df).earlier(168), PackedSeries.of(hourly_df).earlier(
        336
    ).last(RUNUP)

    expected = pd.concat(
        to_pandas(with_features(fold.whole()).horizon(**exprs)) for fold in folds
    )
    assert_same_rows(to_pandas(rehearsals(whole(hourly_df)).horizon(**exprs)), expected)
