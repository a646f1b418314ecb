"""Tests that a run's exported CSV files are read back in batches rather than with one task per series."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gridweek.operators import sizing
from gridweek.settings import RUNUP
from gridweek.storage.bundles import DATASETS, PREDICTION, RUNUP_DATA, dataset_file_name
from gridweek.storage.series_export import SeriesExport
from tests.support import rows
from tests.test_task_sizes import max_partition_size

DAY = date(2025, 1, 21)
HOURS = [datetime(2025, 1, 21) + timedelta(hours=hour) for hour in range(3)]


def export_sample_series(
    spark: SparkSession, folder: Path, n_series: int
) -> tuple[SeriesExport, Path]:
    """Export three hourly rows per series, with every numeric value column set to `item_id / 3`."""
    column_exprs = {
        "item_id": "id DIV 3",
        "time": f"timestampadd(HOUR, id % 3, TIMESTAMP_NTZ'{HOURS[0]}')",
        "forecast_date": f"DATE'{DAY}'",
        "weekend": "false",
    }
    datasets = {
        dataset: spark.range(3 * n_series).selectExpr(
            *(
                f"{column_exprs.get(name, '(id DIV 3) / 3')} AS {name}"
                for name in columns
            )
        )
        for dataset, columns in DATASETS.items()
    }
    export = SeriesExport(spark, str(folder), DAY)
    return export, Path(export.write(datasets))


def test_read_does_not_launch_one_task_per_series(spark, tmp_path):
    n_series = 20 * spark.sparkContext.defaultParallelism
    export, _ = export_sample_series(spark, tmp_path, n_series)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "reading-an-export")
    try:
        lines = rows(export.read()[PREDICTION], "item_id", "line_no", "time", "mean")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup("reading-an-export"))
    )
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )

    assert lines == [
        (item_id, i + 1, hour, item_id / 3)
        for item_id in range(n_series)
        for i, hour in enumerate(HOURS)
    ]
    assert max(stage.numTasks for stage in stages) < n_series / 2


def test_read_parallelism_scales_with_file_count(spark, monkeypatch, tmp_path):
    export, _ = export_sample_series(spark, tmp_path, 100)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 4 * RUNUP)
    runup_df = export.read()[RUNUP_DATA]

    assert runup_df.count() == 300 and max_partition_size(runup_df) <= 4 * len(HOURS)


def test_read_tolerates_bom_crlf_blank_lines_and_unrelated_files(spark, tmp_path):
    export, version_dir = export_sample_series(spark, tmp_path, 1)
    file = version_dir / "item_id=0" / dataset_file_name(PREDICTION, DAY)
    file.write_bytes(
        b"\xef\xbb\xbf" + file.read_bytes().replace(b"\n", b"\r\n") + b"\r\n"
    )
    (version_dir / "item_id=0" / "notes.txt").write_text("Not a part of the export")

    assert rows(export.read()[PREDICTION], "line_no", "time", "q90") == [
        (i + 1, HOURS[i], 0) for i in range(3)
    ]


@pytest.mark.parametrize(
    ("kept_lines", "added", "error"),
    [(0, "", "Unexpected header"), (2, "0,noon\n", "MALFORMED")],
)
def test_read_raises_on_corrupt_file(spark, tmp_path, kept_lines, added, error):
    export, version_dir = export_sample_series(spark, tmp_path, 1)
    file = version_dir / "item_id=0" / dataset_file_name(PREDICTION, DAY)
    # Simulate a corrupt file.
    file.write_text(
        "".join(file.read_text().splitlines(keepends=True)[:kept_lines]) + added
    )

    with pytest.raises(Exception, match=error):
        export.read()[PREDICTION].collect()
