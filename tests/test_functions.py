"""Test column functions and SQL array expressions on literal inputs."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, lit, transform

from gridweek.functions import arrays, clock, codes, parsing
from gridweek.functions.columns import double


def evaluate(spark: SparkSession, *columns: Column) -> list:
    return list(spark.sql("SELECT 1").select(*columns).first())


def timestamp_literal(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")


def literal(values: np.ndarray) -> str:
    return (
        f"array({', '.join(map(literal if np.ndim(values) > 1 else double, values))})"
    )


def test_parses_only_finite_decimal_numbers(spark):
    texts = [" 1.5 ", "-2e3", ".5", "", "n/a", "NaN", "Infinity", "1e999", "1d", "0x10"]
    numbers = evaluate(
        spark, *(parsing.parse_finite_double(lit(text)) for text in texts)
    )
    assert numbers == [1.5, -2000.0, 0.5, *[None] * 7]


def test_plain_numbers_bypass_full_regex_validation(spark, monkeypatch):
    monkeypatch.setattr(parsing, "_NUMBER", "matches no number")
    texts = ["295518", "0.507", "1.", ".5", "1.2.3", ".", "9" * 400, "7\n"]
    numbers = evaluate(
        spark, *(parsing.parse_finite_double(lit(text)) for text in texts)
    )
    assert numbers == [295518.0, 0.507, 1.0, 0.5, *[None] * 4]


def test_hour_ending_24_maps_to_same_date(spark):
    cases = [
        ("20241231", "24"),
        ("20240229", "1"),
        ("20230229", "1"),
        ("20240101", "0"),
        ("20240101", "25"),
    ]
    times = evaluate(
        spark, *(parsing.parse_hour_ending(lit(day), lit(hour)) for day, hour in cases)
    )
    assert times == [
        datetime(2024, 12, 31, 23),
        datetime(2024, 2, 29),
        None,
        None,
        None,
    ]


def test_tenths_to_degrees_returns_nearest_double(spark):
    assert evaluate(
        spark, *(parsing.tenths_to_degrees(lit(text)) for text in ("-12", "3", ""))
    ) == [-1.2, 0.3, None]


def test_timezone_offset_is_dropped_unless_converting_to_utc(spark):
    timestamp = lit("2025-01-28T01:00:00+01:00")
    times = evaluate(
        spark,
        parsing.parse_feed_timestamp(timestamp),
        parsing.parse_feed_timestamp(timestamp, to_utc=True),
    )
    assert times == [datetime(2025, 1, 28, 1), datetime(2025, 1, 28, 0)]


def test_quoted_csv_fields_can_contain_commas(spark):
    (fields,) = evaluate(
        spark,
        transform(parsing.split_csv_fields(lit('"a, b",,c,"d"')), parsing.unquote),
    )
    assert fields == ["a, b", "", "c", "d"]


def test_weekend_runs_from_saturday_through_sunday(spark):
    boundaries = [
        "2024-03-08 23:00:00",
        "2024-03-09 00:00:00",
        "2024-03-10 23:00:00",
        "2024-03-11 00:00:00",
    ]
    assert evaluate(
        spark, *(clock.is_weekend(timestamp_literal(ts)) for ts in boundaries)
    ) == [False, True, True, False]


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    results = evaluate(
        spark,
        clock.start_of_hour(timestamp_literal("2024-03-31 02:30:00")),
        clock.add_hours(timestamp_literal("2024-03-31 01:00:00"), 1),
        clock.from_epoch_seconds(lit(1711850400)),
        clock.hours_between(
            timestamp_literal("2024-03-31 00:00:00"),
            timestamp_literal("2024-04-01 00:00:00"),
        ),
    )
    assert results == [*[datetime(2024, 3, 31, 2)] * 3, 24]


def test_source_names_and_codes_map_both_ways(spark):
    assert codes.get_type_codes(["sun", "sea-wind", "land-wind", "mix"]) == [
        2,
        17,
        1,
        27,
    ]
    lookups = (
        codes.type_code(lit("sea-wind")),
        codes.source_name(lit(27)),
        codes.source_name(lit(41)),
    )
    assert evaluate(spark, *lookups) == [17, "mix", None]
    with pytest.raises(ValueError, match="coal"):
        codes.get_type_codes(["sun", "coal"])


def test_least_squares_matches_numpy_regardless_of_feature_scale(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4, 12)) * [[1e7], [1], [0], [1e-3]]
    target = rng.normal(size=12)
    (weights,) = evaluate(
        spark, expr(arrays.least_squares(literal(features), literal(target)))
    )
    np.testing.assert_allclose(
        np.delete(weights, 2),
        np.linalg.lstsq(np.delete(features, 2, 0).T, target)[0],
        rtol=1e-6,
    )
    assert weights[2] == 0


def test_array_statistics(spark):
    expressions = [
        arrays.mean("array_repeat(0.1D, 999)"),
        arrays.mean("array_repeat(0D, 0)"),
        arrays.median("array(9D, 1D, 2D)"),
        arrays.median("array(9D, 1D, 2D, 4D)"),
        arrays.forecast_autoregression(
            "array(1D, 1D)", "array(0D, 0D, 10D)", {1: "1", 2: "1"}
        ),
        arrays.forecast_variance_ratios(3, {1: "0.5D"}),
    ]
    assert evaluate(spark, *map(expr, expressions)) == [
        0.1,
        None,
        2,
        3,
        [2, 3, 15],
        [1, 1.25, 1.3125],
    ]
