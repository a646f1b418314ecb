"""Test that approximate queries stay within their error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest

from gridweek.queries import quality, readings_sql, series_sql
from tests.support import run_sql, to_pandas


@pytest.fixture(scope="module")
def measured(sample_folder) -> pd.DataFrame:
    return run_sql(sample_folder, series_sql.MEASURED_HOURS)


def assert_quantiles(
    result: pd.DataFrame,
    keys: list[str],
    samples: dict[tuple, np.ndarray],
    slack: float,
) -> None:
    result = result.set_index(keys, verify_integrity=True)
    assert result.n_values.to_dict() == {
        key: len(values) for key, values in samples.items() if len(values)
    }
    for key, row in result.iterrows():
        for level, quantile in ((0.1, row.q10), (0.5, row.q50), (0.9, row.q90)):
            assert np.mean(samples[key] < quantile) <= level + slack
            assert np.mean(samples[key] <= quantile) >= level - slack


def test_hour_of_week_quantiles_are_within_one_percent_rank_error(
    spark, sample_folder, measured
):
    by_hour_of_week = measured.groupby(
        [measured.time.dt.weekday, measured.time.dt.hour]
    ).emissionfactor
    samples = {key: values.dropna().to_numpy() for key, values in by_hour_of_week}
    result = to_pandas(quality.approx_factor_quantiles(spark, sample_folder))
    assert_quantiles(result, ["day_of_week", "hour_of_day"], samples, slack=0.01)


def test_lookback_quantiles_use_exactly_the_previous_28_days(
    spark, sample_folder, measured
):
    samples = {}
    for item_id, group in measured.groupby("item_id"):
        for day in group.time.dt.normalize().unique():
            in_lookback = group.time.between(
                day - pd.Timedelta(days=28), day, inclusive="left"
            )
            samples[item_id, day.date()] = (
                group.emissionfactor[in_lookback].dropna().to_numpy()
            )
    result = to_pandas(quality.approx_lookback_quantiles(spark, sample_folder))
    assert_quantiles(result, ["item_id", "as_of"], samples, slack=1e-12)


def test_coverage_estimates_are_within_five_percent(spark, sample_folder):
    exact = run_sql(
        sample_folder,
        f"""SELECT time::DATE AS reading_day, type_code, classification, count(*) AS n_rows,
            count(DISTINCT item_id) AS approx_series, count(DISTINCT (item_id, time)) AS approx_readings
        FROM ({readings_sql.HOURLY}) GROUP BY ALL ORDER BY ALL""",
    )
    result = to_pandas(
        quality.approx_feed_coverage(spark, sample_folder),
        "reading_day",
        "type_code",
        "classification",
    )
    approx_columns = ["approx_series", "approx_readings"]
    pd.testing.assert_frame_equal(
        result.drop(columns=approx_columns), exact.drop(columns=approx_columns)
    )
    np.testing.assert_allclose(result[approx_columns], exact[approx_columns], rtol=0.05)
