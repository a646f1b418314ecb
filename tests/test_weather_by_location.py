"""Tests for joining series to the nearest weather cell using an exact nearest-neighbor search with no cross join."""

import re
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from gridweek.operators.nearest import find_nearest_sites
from gridweek.plans.inputs import load_run_weather
from gridweek.plans.run_weather import NEAREST_CELL, Place, NearestCellWeather
from gridweek.queries import readings
from gridweek.sources.tables import read_table
from tests.support import (
    NAN,
    RUN_DATE,
    RUN_MIDNIGHT,
    assert_same_rows,
    hours,
    pack,
    reading,
    rows,
    to_pandas,
    write_tables,
)

NEXT_DATE = RUN_DATE + timedelta(1)


def make_coordinates_df(spark, points: np.ndarray | list) -> DataFrame:
    return spark.createDataFrame(
        pd.DataFrame(np.array(points, float), columns=["latitude", "longitude"])
    )


def make_random_points(rng: np.random.Generator, points_per_region: int) -> np.ndarray:
    """Sample points south of 20°S, in one country, in one street, near the North Pole and across the antimeridian."""
    bboxes = [
        (-90, -180, -20, 180),
        (51, 3, 54, 7),
        (52, 5, 52.001, 5.001),
        (89.9, -180, 90, 180),
        (0, 179, 1, 181),
    ]
    points = np.vstack(
        [rng.uniform(bbox[:2], bbox[2:], (points_per_region, 2)) for bbox in bboxes]
    )
    return np.column_stack([points[:, 0], (points[:, 1] + 180) % 360 - 180])


def brute_force_nearest(
    point: np.ndarray, sites: np.ndarray
) -> tuple[float, float, float]:
    (lat, lon), (site_lats, site_lons) = np.radians(point), np.radians(sites).T
    haversine = (
        np.sin((site_lats - lat) / 2) ** 2
        + np.cos(lat) * np.cos(site_lats) * np.sin((site_lons - lon) / 2) ** 2
    )
    distances = 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(0, 1)))
    return min(
        map(
            tuple,
            np.column_stack([sites, distances])[distances <= distances.min() + 1e-6],
        )
    )


def make_run_hours(spark, n_series: int) -> DataFrame:
    time_expr = (
        f"timestampadd(HOUR, id DIV 1000, '{RUN_MIDNIGHT}'::TIMESTAMP_NTZ) AS time"
    )
    return spark.range(n_series).selectExpr(
        "id AS item_id", f"DATE '{RUN_DATE}' AS run_date", time_expr
    )


def test_nearest_sites_match_brute_force_and_use_only_hash_joins_on_parent_box(
    spark, capsys
):
    rng = np.random.default_rng(0)
    lattice = [(lat, lon) for lat in range(10, 20) for lon in range(-5, 6, 2)]
    sites = np.vstack(
        [
            make_random_points(rng, 1500),
            lattice,
            [(90, 7), (90, -7), (30, 180), (30, -180)],
        ]
    )
    points = np.vstack(
        [make_random_points(rng, 150), rng.uniform((-90, -180), (90, 180), (300, 2))]
    )
    points = np.vstack(
        [points, [(15, 0), (12.5, 1), (90, 0), (30, 180), (-52, -175)], sites[::500]]
    )

    nearest_df = find_nearest_sites(
        make_coordinates_df(spark, np.vstack([points, points[:9]])),
        make_coordinates_df(spark, sites),
    )
    site_by_point = {
        (row.latitude, row.longitude): (*row.site, row.distance_km)
        for row in nearest_df.collect()
    }

    assert nearest_df.count() == len(points)
    np.testing.assert_allclose(
        [site_by_point[tuple(point)] for point in points],
        [brute_force_nearest(point, sites) for point in points],
        rtol=0,
        atol=1e-7,
    )
    nearest_df.explain()
    joins = re.findall(r"\w+(?:Join|Product) .*", capsys.readouterr().out)
    assert len(joins) > 5 and all("parent" in join and "Hash" in join for join in joins)


def test_nearest_sites_require_valid_coordinates_and_matching_join_key(spark):
    schema = "key int, latitude double, longitude double"
    invalid_rows = [
        (1, None, 0.0),
        (1, NAN, 0.0),
        (1, 0.0, NAN),
        (1, 90.5, 0.0),
        (1, 0.0, -181.0),
    ]
    points_df = spark.createDataFrame(
        [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 0.0, 0.0), *invalid_rows], schema
    )
    sites_df = spark.createDataFrame(
        [(1, 0.0, 180.0), (2, 0.0, 0.0), *invalid_rows], schema
    )
    nearest_df = find_nearest_sites(points_df, sites_df, ["key"])
    assert rows(nearest_df, "key", "distance_km") == [
        (1, pytest.approx(6371 * np.pi)),
        (2, 0),
    ]


def test_series_use_latest_valid_pack_of_nearest_cell_and_unmatched_are_reported(
    spark, tmp_path, reports
):
    north = {"latitude": 53.0, "longitude": 5.0}
    south = {"latitude": 51.0, "longitude": 5.0}
    packs = [
        pack(7, [1.0], **north),
        pack(8, [2.0], **north),
        pack(0, [3.0], step=900, **north),
    ]
    packs += [pack(0, None, **north), pack(0, [4.0], **south), pack(9, [NAN], **south)]
    packs += [pack(3, [5.0]), pack(3, [6.0], run_date=NEXT_DATE)]
    points = [
        {"item_id": 0, **north},
        {"item_id": 1, "latitude": 80.0, "longitude": -100.0},
        {"item_id": 2, **south},
    ]
    folder = write_tables(
        tmp_path, weather_packs=packs, grid_points=[*points, {"item_id": 3}]
    )
    run_hours_df = make_run_hours(spark, 5).union(
        make_run_hours(spark, 1).selectExpr("item_id", "run_date + 1", "time")
    )

    weather = load_run_weather(spark, folder, None, reports, NEAREST_CELL)
    weather.report(run_hours_df, reports)

    temperatures = [
        row[-1]
        for row in rows(
            weather.joined(run_hours_df), "run_date", "item_id", "air_temperature"
        )
    ]
    assert temperatures == [2.0, 2.0, None, None, None, None]
    assert rows(
        weather.counted(make_run_hours(spark, 4)), "item_id", "weather_hours"
    ) == [(0, 1), (1, 1), (2, 0), (3, None)]
    assert rows(reports["rejected_packs"], "reason") == [("no values",)]
    assert rows(reports["series_without_weather"], "item_id", "run_date", "reason") == [
        (0, NEXT_DATE, "no weather cell"),
        (3, RUN_DATE, "no valid location"),
        (4, RUN_DATE, "no valid location"),
    ]


def test_fixed_location_joins_one_pack_to_all_series_without_shuffle(
    spark, tmp_path, reports, capsys
):
    packs = [
        pack(5, [1.5], latitude=52.0, longitude=5.0),
        pack(6, [9.0], latitude=10.0, longitude=5.0),
    ]
    weather = load_run_weather(
        spark,
        write_tables(tmp_path, weather_packs=packs),
        [RUN_DATE],
        reports,
        Place(52.15, 5.4),
    )
    joined_df = weather.joined(make_run_hours(spark, 1000))

    assert rows(joined_df, "air_temperature") == [(1.5,)] * 1000
    joined_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_weather_above_broadcast_threshold_uses_shuffle_join_on_pack_and_time(
    spark, sample_folder, capsys
):
    tables = read_table(spark, sample_folder, "grid_points"), read_table(
        spark, sample_folder, "weather_packs"
    )
    shuffled_df = NearestCellWeather.near_each(*tables, max_broadcast_rows=10).joined(
        make_run_hours(spark, 500)
    )
    shuffled_df.explain()
    plan = capsys.readouterr().out

    assert "Broadcast" not in plan and re.search(
        r"hashpartitioning\(pack_id#\w+, time#", plan
    )
    assert_same_rows(
        to_pandas(shuffled_df),
        to_pandas(
            NearestCellWeather.near_each(*tables).joined(make_run_hours(spark, 500))
        ),
    )


def test_rows_are_kept_with_null_weather_when_no_packs_exist(spark, tmp_path):
    reading_rows = [
        reading(1, 27, RUN_MIDNIGHT - hours(1), 1.0, RUN_MIDNIGHT, emissionfactor=0.3)
    ]
    result_df = readings.weather_by_location(
        spark, write_tables(tmp_path, grid_readings=reading_rows), [RUN_DATE]
    )
    assert rows(
        result_df, "emissionfactor", "pack_id", "distance_km", "air_temperature"
    ) == [(0.3, None, None, None)]


def test_unknown_weather_option_and_invalid_coordinates_are_rejected(
    spark, sample_folder, reports
):
    with pytest.raises(ValueError, match="closest"):
        load_run_weather(spark, sample_folder, None, reports, "closest")
    with pytest.raises(ValueError, match="globe"):
        Place(91, 0)
