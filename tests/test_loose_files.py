"""Tests that raw downloaded files are read in splits and match the archive tables. All corrupt data is synthetic."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import SparkSession

from gridweek import cli
from gridweek.plans import restore, training
from gridweek.queries import files as file_queries
from gridweek.queries import files_sql
from gridweek.sources import downloads, energy_csv, stations
from gridweek.sources.text_files import RawTextFiles
from gridweek.storage.paths import Location
from gridweek.storage.reports import Reports
from tests.awkward import build_edge_case_tables
from tests.support import (
    MIX_HEADER,
    VOLUME_HEADER,
    assert_same_rows,
    make_energy_file,
    hours,
    rows,
    run_sql,
    make_station_file,
    to_pandas,
    write_tables,
)
from tests.test_sources import MIX, NEW_YEAR, SUN, write_raw_file


def session_with_split_size(spark: SparkSession, n_bytes: int) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", n_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


def collect_parsed_lines(spark: SparkSession, folder: str) -> list[list[tuple]]:
    """Collect the valid and rejected rows from the energy and station parsers, excluding file IDs."""
    energy_df = energy_csv.parse_lines(energy_csv.find_files(spark, folder))
    weather_df = stations.parse_lines(downloads.station_files(spark, folder))
    return [rows(df, *df.drop("file_id").columns) for df in (energy_df, weather_df)]


def test_large_file_is_split_across_tasks_and_matches_table_rows_and_rejects(
    spark, tmp_path
):
    lines = [
        f"ü,{NEW_YEAR + hours(n)},{n},0.5" if n % 97 else ("", "u,soon,1,1")[n % 2]
        for n in range(9000)
    ]
    station_lines = [f"260,20250101,{n % 26},0,{n}" for n in range(6000)]
    large_file = make_energy_file(0, MIX, "\ufeff" + MIX_HEADER, *lines, end="\r\n")
    station_file = make_station_file(260, *station_lines)
    for file in (large_file, station_file):
        write_raw_file(tmp_path / "loose", file)
    tables_dir = write_tables(
        tmp_path / "tables", energy_files=[large_file], station_files=[station_file]
    )
    session = session_with_split_size(spark, 40_000)

    assert collect_parsed_lines(
        session, str(tmp_path / "loose")
    ) == collect_parsed_lines(spark, tables_dir)
    parsed_df = energy_csv.parse_lines(
        energy_csv.find_files(session, str(tmp_path / "loose"))
    )
    task_counts = (
        parsed_df.where("time IS NOT NULL")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in task_counts.collect()) < 9000 / 4


def test_finds_header_beyond_first_split(spark, tmp_path):
    late_header_file = make_energy_file(
        0,
        SUN,
        *[" " * 999] * 30,
        VOLUME_HEADER,
        f"{'u' * 30_000},{NEW_YEAR},1",
        "u,soon,2",
    )
    station_file = make_station_file(260, "260,20250101,1,0,35", "260,20250101,25,0,1")
    station_file["file_text"] = station_file["file_text"].replace(
        "999\n", "9" * 999 + "\n"
    )
    for file in (late_header_file, station_file):
        write_raw_file(tmp_path / "loose", file)
    tables_dir = write_tables(
        tmp_path / "tables",
        energy_files=[late_header_file],
        station_files=[station_file],
    )

    assert collect_parsed_lines(
        session_with_split_size(spark, 8000), str(tmp_path / "loose")
    ) == collect_parsed_lines(spark, tables_dir)


def test_edge_case_files_parse_identically_after_restore(spark, tmp_path, reports):
    edge_cases = build_edge_case_tables()
    preamble_only = make_station_file(5, file_text="text\n" * stations.PREAMBLE_LINES)
    archived = {
        "energy_files": edge_cases["energy_files"],
        "station_files": [*edge_cases["station_files"], preamble_only],
    }
    tables_dir = write_tables(tmp_path / "tables", **archived)
    restore_dir = str(tmp_path / "loose")

    assert restore.restore_downloads(spark, tables_dir, restore_dir, reports) == sum(
        map(len, archived.values())
    )
    assert collect_parsed_lines(spark, restore_dir) == collect_parsed_lines(
        spark, tables_dir
    )


def test_training_frame_from_restored_files_matches_tables(
    spark, sample_folder, tmp_path, reports
):
    cli.main(
        [
            "restore",
            "--data-folder",
            sample_folder,
            "--training-folder",
            str(tmp_path / "loose"),
        ]
    )
    training_df = training.training_frame(spark, str(tmp_path / "loose"), reports)
    assert_same_rows(
        to_pandas(training_df), run_sql(sample_folder, files_sql.BUILD_TRAINING_FRAME)
    )


def test_restore_rejects_unsafe_file_names_and_existing_destination(
    spark, tmp_path, reports
):
    unsafe_names = [
        "../../../../escaped.csv",
        "..",
        "",
        "_hidden.csv",
        "a:b.csv",
        "x" * 256,
    ]
    archived = [
        make_energy_file(1, name, "text")
        for name in (*unsafe_names, "a [b] {c} 5%+é.csv")
    ]
    tables_dir = write_tables(tmp_path / "tables", energy_files=archived)

    assert (
        restore.restore_downloads(spark, tables_dir, str(tmp_path / "loose"), reports)
        == 1
    )
    assert rows(reports["unrestored_files"], "file_name") == [
        (name,) for name in sorted(unsafe_names)
    ]
    assert rows(
        restore.read_restored_exports(spark, str(tmp_path / "loose")), "file_name"
    ) == [("a [b] {c} 5%+é.csv",)]
    with pytest.raises(FileExistsError):
        restore.restore_downloads(
            spark, tables_dir, str(tmp_path / "loose"), Reports(spark)
        )


def test_restoring_empty_archives_returns_empty_catalog(spark, tmp_path):
    assert file_queries.restore_downloads(spark, write_tables(tmp_path)).count() == 0


def test_file_ids_are_ordered_by_download_then_name_then_folder(spark, tmp_path):
    paths = [
        "download=9/z.csv",
        "download=10/a.csv",
        "a.csv",
        "b/a.csv",
        "b/c/a.csv",
        "b-c/a.csv",
        "a (1).csv",
    ]
    paths += [f"n{i:03d}.csv" for i in range(60)]
    for path in paths:
        write_raw_file(
            (tmp_path / path).parent, make_energy_file(0, os.path.basename(path))
        )
    listing = RawTextFiles.find(Location(spark, str(tmp_path)), ["*.csv"]).listing
    assert rows(listing, "file_id", "path") == [
        (i, str(tmp_path / path)) for i, path in enumerate(paths)
    ]


def test_incremental_load_does_not_open_earlier_files(spark, tmp_path, reports):
    for folder, day in (("early", 13), ("late", 15)):
        file = make_energy_file(0, SUN, VOLUME_HEADER, f"u,{NEW_YEAR},{day}")
        write_raw_file(
            tmp_path / folder, file, int(datetime(2025, 1, day, 12).timestamp())
        )
    # A mismatched checksum makes any read of the earlier file fail.
    (tmp_path / "early" / f".{SUN}.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )

    new_files = energy_csv.find_files(spark, str(tmp_path)).where(
        f"landed_at >= '{date(2025, 1, 14)}'"
    )
    assert rows(energy_csv.read_valid_lines(new_files, reports), "volume") == [(15,)]
