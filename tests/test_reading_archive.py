"""Tests that the archive deduplicates readings, and that loads and queries open only the daily partitions they need."""

import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from gridweek import cli
from gridweek.queries import readings as queries
from gridweek.queries import readings_sql
from gridweek.sources.tables import read_raw_table
from gridweek.storage import reading_archive
from gridweek.storage.reading_archive import ReadingArchive
from tests.support import (
    NAN,
    RUN_DATE,
    RUN_MIDNIGHT,
    make_arrow_table,
    assert_same_rows,
    hours,
    reading,
    rows,
    run_sql,
    to_pandas,
    write_tables,
)


def make_reading_log(spark, readings: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table("grid_readings", readings),
        reading_archive.SCHEMAS["grid_readings"],
    )


def corrupt_other_partitions(folder: Path, start_date: date, n_days: int) -> None:
    """Corrupt every Parquet file outside the `n_days` partitions from `start_date`, so that reading one fails."""
    intact_partitions = {
        f"reading_day={start_date + timedelta(day)}" for day in range(n_days)
    }
    files_to_corrupt = [
        file
        for file in folder.rglob("*.parquet")
        if file.parent.name not in intact_partitions
    ]
    assert files_to_corrupt
    for file in files_to_corrupt:
        file.write_bytes(b"not Parquet")


@pytest.fixture(scope="module")
def archive_folder(spark, sample_folder, tmp_path_factory) -> str:
    folder_args = [
        "--data-folder",
        sample_folder,
        "--archive-folder",
        str(tmp_path_factory.mktemp("archive")),
    ]
    cli.main(["archive", *folder_args, "--end", "2025-01-21"])
    cli.main(["archive", *folder_args, "--start", "2025-01-20"])
    return folder_args[-1]


@pytest.mark.parametrize("name", ["runup_window", "horizon_window", "assemble_sources"])
def test_archive_query_results_match_raw_log(
    spark, sample_folder, archive_folder, name
):
    expected = run_sql(sample_folder, getattr(readings_sql, name.upper()))
    assert_same_rows(to_pandas(getattr(queries, name)(spark, archive_folder)), expected)


def test_archive_deduplicates_readings_and_preserves_values(
    spark, sample_folder, archive_folder
):
    raw_df = read_raw_table(spark, sample_folder, "grid_readings")
    archived_df = ReadingArchive(spark, archive_folder).read().select(raw_df.columns)
    assert (
        archived_df.exceptAll(raw_df.distinct()).isEmpty()
        and archived_df.count() == raw_df.distinct().count()
    )
    assert (
        archived_df.count() < raw_df.count()
        and not archived_df.where("isnan(volume)").isEmpty()
    )


def test_date_range_becomes_partition_filter(spark, archive_folder, capsys):
    queries.select_readings(spark, archive_folder).explain("formatted")
    (filters,) = re.findall(r"PartitionFilters: (.*)", capsys.readouterr().out)
    assert re.search(
        r"reading_day#\d+ >= 2025-01-01.*reading_day#\d+ < 2025-01-15", filters
    )


def test_daily_windows_and_loads_prune_unrelated_partitions(spark, tmp_path):
    noons = [RUN_MIDNIGHT + hours(24 * day + 12) for day in range(-31, 10)]
    readings = [
        reading(1, 2, noon, 1.0, noons[0], classification=1 + (noon < RUN_MIDNIGHT))
        for noon in noons
    ]
    archive = ReadingArchive(spark, str(tmp_path))
    archive.add(make_reading_log(spark, readings))

    corrupt_other_partitions(tmp_path, RUN_DATE - timedelta(28), 35)
    assert len(queries.runup_window(spark, str(tmp_path), [RUN_DATE]).collect()) == 28
    corrupt_other_partitions(tmp_path, RUN_DATE, 7)
    assert len(queries.horizon_window(spark, str(tmp_path), [RUN_DATE]).collect()) == 7

    corrupt_other_partitions(tmp_path, RUN_DATE, 1)
    snapshot = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    archive.add(
        make_reading_log(
            spark, [readings[31], reading(1, 2, noons[31], 2.0, noons[-1])]
        )
    )
    assert rows(
        archive.read(RUN_DATE, RUN_DATE + timedelta(1)), "load_no", "volume"
    ) == [(1, 1.0), (2, 2.0)]
    assert all(file.read_bytes() == content for file, content in snapshot.items())


def test_load_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    times = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23),
        datetime(2024, 3, 31, 23),
        datetime(9999, 12, 31, 23),
    ]
    batch_df = make_reading_log(
        spark, [reading(1, 99, time, NAN, RUN_MIDNIGHT) for time in times] * 2
    )
    archive = ReadingArchive(spark, str(tmp_path))

    def interrupt_commit(*_: object) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reading_archive, "commit_version", interrupt_commit)
        archive.add(batch_df)
    assert archive.read().isEmpty()
    for _ in range(2):
        archive.add(batch_df)
        assert rows(archive.read(), "reading_day", "load_no") == [
            (time.date(), 2) for time in times
        ]


def test_empty_log_produces_empty_archive(spark, tmp_path):
    assert queries.archive_reading_log(spark, write_tables(tmp_path)).isEmpty()
