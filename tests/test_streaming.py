"""Test that the streaming jobs match the batch results regardless of arrival order and restarts."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from gridweek import cli
from gridweek.queries import streams_sql
from gridweek.storage.merged_table import MergeOnReadTable
from gridweek.streaming.forecasts import RollingForecast
from gridweek.streaming.job import StreamJob
from gridweek.streaming.pages import PageIngest
from gridweek.streaming.readings import (
    CurrentReadings,
    DailyFactor,
    FeedOutages,
    ForecastErrors,
    GreenVolume,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    hours,
    page,
    reading,
    rows,
    run_sql,
    series,
    to_pandas,
)

NOON = datetime(2025, 1, 10, 12)

REFERENCE_SQL = {
    PageIngest: streams_sql.STREAM_INGEST_PAGES,
    CurrentReadings: streams_sql.STREAM_UPSERT_READINGS,
    GreenVolume: streams_sql.STREAM_GREEN_VOLUME,
    DailyFactor: streams_sql.STREAM_DAILY_FACTOR,
    ForecastErrors: streams_sql.STREAM_FORECAST_ERRORS,
    FeedOutages: streams_sql.STREAM_FEED_OUTAGES,
    RollingForecast: streams_sql.STREAM_ROLLING_FORECAST,
}
MERGED_TABLES = {
    PageIngest: "readings",
    FeedOutages: "deliveries",
    RollingForecast: "runups",
}


def land_file_and_run(
    job: StreamJob, folder: Path, records: pa.Table | list[dict]
) -> DataFrame:
    """Write a new Parquet file to the job's source folder and process all available data."""
    source_dir = folder / f"{job.source}.parquet"
    source_dir.mkdir(exist_ok=True)
    records = (
        records
        if isinstance(records, pa.Table)
        else make_arrow_table(job.source, records)
    )
    pq.write_table(
        records, source_dir / f"part-{len(list(source_dir.iterdir()))}.parquet"
    )
    return job.catch_up(str(folder))


def inject_failure_after_merge(job: StreamJob) -> StreamJob:
    """Patch the job to fail after merging a micro-batch, before it updates derived tables or commits the checkpoint."""
    table: MergeOnReadTable = getattr(job, MERGED_TABLES.get(type(job), "current"))

    def merge_then_fail(*args) -> None:
        MergeOnReadTable.merge(table, *args)
        raise InterruptedError

    table.merge = merge_then_fail
    return job


@pytest.mark.parametrize("job_type", REFERENCE_SQL)
def test_matches_batch_despite_out_of_order_rows_duplicates_and_restart(
    spark, sample_folder, tmp_path, job_type
):
    table = pq.read_table(f"{sample_folder}/{job_type.source}.parquet")
    table = table.take(np.random.default_rng(0).permutation(len(table)))
    state_dir = str(tmp_path / "state")

    land_file_and_run(
        job_type(spark, state_dir), tmp_path, table[: len(table) * 6 // 10]
    )
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        land_file_and_run(
            inject_failure_after_merge(job_type(spark, state_dir)),
            tmp_path,
            table[len(table) // 2 :],
        )
    result = to_pandas(job_type(spark, state_dir).catch_up(str(tmp_path)))

    assert_same_rows(result, run_sql(sample_folder, REFERENCE_SQL[job_type]))


def test_rejected_pages_are_deduplicated(spark, tmp_path):
    job = PageIngest(spark, str(tmp_path / "state"))
    pages = [page(1, "sun", status_code=None)]
    assert (
        land_file_and_run(job, tmp_path, pages).isEmpty()
        and land_file_and_run(job, tmp_path, pages).isEmpty()
    )
    assert rows(job.rejects.read(), "item_id", "reason") == [(1, "timeout")]


def test_correction_can_retract_daily_aggregate(spark, tmp_path):
    job = DailyFactor(spark, str(tmp_path / "state"), buckets=3)
    assert rows(
        land_file_and_run(
            job, tmp_path, [reading(1, 27, NOON, 10.0, NOON, emissionfactor=0.5)]
        ),
        "co2_kg",
    ) == [(5.0,)]
    assert rows(
        land_file_and_run(job, tmp_path, [reading(1, 2, NOON, 10.0, NOON)]), "co2_kg"
    ) == [(5.0,)]
    assert (
        rows(
            land_file_and_run(
                job, tmp_path, [reading(1, 27, NOON, None, NOON + hours(999))]
            ),
            "co2_kg",
        )
        == []
    )


def test_late_row_upserts_only_affected_series(spark, tmp_path):
    job = DailyFactor(spark, str(tmp_path / "state"))
    land_file_and_run(
        job,
        tmp_path,
        [
            reading(item, 27, NOON, 10.0, NOON, emissionfactor=0.5)
            for item in range(500)
        ],
    )
    result = land_file_and_run(
        job,
        tmp_path,
        [reading(7, 27, NOON + hours(1), 10.0, NOON + hours(99), emissionfactor=0.1)],
    )

    assert (
        rows(result.where("n_hours > 1"), "item_id", "co2_kg") == [(7, 6.0)]
        and result.count() == 500
    )
    assert [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("state/*/*2/rows/*/*.parquet")
    ] == [1, 1]


def test_late_row_merges_two_sessions(spark, tmp_path):
    job = FeedOutages(spark, str(tmp_path / "state"))
    first, middle, last = (
        reading(1, 2, NOON, 1.0, NOON + hours(offset)) for offset in (0, 36, 72)
    )
    assert rows(land_file_and_run(job, tmp_path, [first, last]), "n_deliveries") == [
        (1,),
        (1,),
    ]
    assert rows(
        land_file_and_run(job, tmp_path, [middle]), "session_start", "n_deliveries"
    ) == [(NOON, 3)]


def test_forecast_is_removed_when_lookback_window_has_no_target(spark, tmp_path):
    job = RollingForecast(spark, str(tmp_path / "state"))
    land_file_and_run(
        job, tmp_path, [row for item in range(20) for row in series(item, [0.5], NOON)]
    )
    result = land_file_and_run(
        job,
        tmp_path,
        series(0, [None], NOON + hours(672)) + series(1, [None], NOON + hours(671)),
    )
    assert rows(result.where("step = 1"), "item_id", "time") == [
        (1, NOON + hours(672)),
        *((item, NOON + hours(1)) for item in range(2, 20)),
    ]


def test_cli_processes_backlog_one_file_per_batch(spark, tmp_path):
    landing_dir = tmp_path / "grid_readings.parquet"
    state_dir = tmp_path / "state"
    landing_dir.mkdir()
    for part_no, age in enumerate((0, 5)):
        records = [reading(1, 2, NOON, float(age), NOON - hours(age))]
        pq.write_table(
            make_arrow_table("grid_readings", records),
            landing_dir / f"part-{part_no}.parquet",
        )

    folder_args = ["--data-folder", str(tmp_path), "--state-folder", str(state_dir)]
    cli.main(["stream", "readings", *folder_args, "--files-per-batch", "1"])

    assert len(list(state_dir.glob("checkpoint/commits/[0-9]"))) == 2
    assert rows(
        CurrentReadings(spark, str(state_dir)).result(), "volume", "first_landed_at"
    ) == [(0.0, NOON - hours(5))]
