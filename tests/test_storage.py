"""Test that writes are atomic and that a run deletes only files it created."""

import itertools
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error

from gridweek.models.regression import PARAMETERS, TERMS
from gridweek.operators.latest import get_latest_records
from gridweek.plans.promotion import RegressionRegistry
from gridweek.settings import ForecastSpec
from gridweek.storage import bundles
from gridweek.storage.bundles import DATASETS, PREDICTION, RUNUP_DATA, ForecastArchive
from gridweek.storage.merged_table import MergeOnReadTable
from gridweek.storage.model_store import ModelStore
from gridweek.storage.workspace import get_shared_folder, stage
from tests.support import rows

FIRST = date(2025, 1, 20)
SECOND = date(2025, 1, 21)


def make_bundle(
    spark: SparkSession, day: date, value: float, n_series: int = 1
) -> dict[str, DataFrame]:
    values_by_type = {"bigint": col("id"), "double": lit(value), "boolean": lit(True)}
    return {
        dataset: spark.range(n_series, numPartitions=1).select(
            *(
                values_by_type.get(dtype, lit(day)).cast(dtype).alias(name)
                for name, dtype in schema.items()
            )
        )
        for dataset, schema in DATASETS.items()
    }


def newest(versions: DataFrame) -> DataFrame:
    return get_latest_records(versions, ["key"], ["version"])


def test_staged_tables_are_written_to_shared_folder(spark):
    (file,) = stage(spark.range(1, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_never_falls_back_to_local_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_partially_written_model_is_not_loaded(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))

    def run_interrupted_save() -> None:
        with pytest.raises(KeyboardInterrupt), store.saving("toy") as version:
            version.write_table("parameters", spark.range(9))
            raise KeyboardInterrupt

    run_interrupted_save()
    with pytest.raises(FileNotFoundError):
        store.load_table("toy")
    store.save_table("toy", spark.range(2))
    run_interrupted_save()
    assert store.load_table("toy").count() == 2


def test_loading_model_with_mismatched_kind_or_horizon_raises(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.save_table("toy", spark.range(1))
    with pytest.raises(ValueError, match="toy"):
        store.load_table("forecaster")
    with pytest.raises(ValueError, match="fitted for"):
        store.load_table("toy", ForecastSpec(horizon=24))


def test_rerun_overwrites_only_its_own_date(spark, tmp_path):
    archive = ForecastArchive(spark, str(tmp_path))
    for day, value in ((FIRST, 1.0), (SECOND, 0.1 + 0.2), (FIRST, 3.0)):
        archive.publish(day, make_bundle(spark, day, value))
    assert rows(archive.read(PREDICTION), "forecast_date", "mean") == [
        (FIRST, 3.0),
        (SECOND, 0.1 + 0.2),
    ]
    assert sorted(
        pd.read_csv(file)["mean"].item()
        for file in tmp_path.glob("prediction_*.csv/*.csv")
    ) == [0.3, 3.0]

    archive.publish(FIRST, make_bundle(spark, FIRST, 4.0, n_series=0))
    assert rows(archive.read(RUNUP_DATA), "forecast_date") == [(SECOND,)]


def test_failed_run_leaves_archive_unchanged(spark, tmp_path):
    archive = ForecastArchive(spark, str(tmp_path))
    archive.publish(FIRST, make_bundle(spark, FIRST, 1.0))
    for day in (FIRST, SECOND):
        failing_bundle = make_bundle(spark, day, 2.0)
        failing_bundle[PREDICTION] = failing_bundle[PREDICTION].where(
            raise_error("executor lost").isNull()
        )
        with pytest.raises(PySparkException):
            archive.publish(day, failing_bundle)

    assert archive.dates() == [FIRST]
    assert rows(archive.read(RUNUP_DATA), "volume_green") == [(1.0,)]


def read_current_csv_means(folder: Path) -> list[float]:
    """Return the current prediction means as seen by a plain CSV reader."""
    return [
        mean
        for file in folder.glob("prediction_*.csv/*.csv")
        for mean in pd.read_csv(file)["mean"]
    ]


@pytest.mark.parametrize(
    ("step", "earlier_calls", "committed"),
    [
        ("concurrently", 0, 1.0),
        ("commit_version", 0, 1.0),
        ("for_each_file", 0, 2.0),
        ("for_each_file", 1, 2.0),
    ],
)
def test_publish_is_atomic_when_interrupted_at_any_step(
    spark, tmp_path, monkeypatch, step, earlier_calls, committed
):
    archive = ForecastArchive(spark, str(tmp_path))
    original_step = getattr(bundles, step)
    call_counter = itertools.count()
    archive.publish(FIRST, make_bundle(spark, FIRST, 1.0), {"run": 1.0})

    def fail_on_nth_call(*args: object) -> object:
        if next(call_counter) == earlier_calls:
            raise InterruptedError
        return original_step(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(bundles, step, fail_on_nth_call)
        archive.publish(FIRST, make_bundle(spark, FIRST, 2.0), {"run": 2.0})

    assert archive.dates() == [FIRST] and archive.inputs_of(FIRST) == {"run": committed}
    assert [row[-1] for name in DATASETS for row in archive.read(name).collect()] == [
        committed
    ] * 3
    assert (
        archive.finish_stopped_runs() == [FIRST] * (committed == 2.0)
        and archive.finish_stopped_runs() == []
    )
    assert read_current_csv_means(tmp_path) == [committed]


def test_rerun_preserves_existing_paths_and_reader_snapshot(spark, tmp_path):
    archive = ForecastArchive(spark, str(tmp_path))
    archive.publish(
        FIRST,
        {
            name: df.repartition(3)
            for name, df in make_bundle(spark, FIRST, 1.0, n_series=9).items()
        },
    )
    paths_before = set(tmp_path.rglob("*"))
    snapshot_df = archive.read(PREDICTION)
    archive.publish(FIRST, make_bundle(spark, FIRST, 2.0))

    assert (
        paths_before < set(tmp_path.rglob("*"))
        and rows(snapshot_df, "mean") == [(1.0,)] * 9
    )
    assert read_current_csv_means(tmp_path) == [2.0] and rows(
        archive.read_fixed_paths(PREDICTION), "mean"
    ) == [(2.0,)]


def test_publish_never_overwrites_externally_written_part_files(spark, tmp_path):
    make_bundle(spark, FIRST, 1.0)[PREDICTION].write.csv(
        str(tmp_path / f"prediction_{FIRST}.csv"), header=True
    )
    with pytest.raises(FileExistsError, match="no copy"):
        ForecastArchive(spark, str(tmp_path)).publish(
            FIRST, make_bundle(spark, FIRST, 2.0)
        )
    assert read_current_csv_means(tmp_path) == [1.0]


def test_small_merges_have_bounded_write_amplification(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), "key % 2", newest, max_layers=3)
    row_counts = {}
    table.merge(spark.range(20_000).selectExpr("id AS key", "0 AS version"))
    for version in range(1, 13):
        change = table.merge(
            spark.range(1, 21, 2).selectExpr(
                f"id + {4 * version} AS key", f"{version} AS version"
            )
        )
        row_counts |= {
            file: pq.read_metadata(file).num_rows
            for file in tmp_path.rglob("*.parquet")
        }
        assert change.partitions == {"1"} and len(table.read(["1"]).inputFiles()) <= 3

    assert sum(row_counts.values()) - 20_000 <= 4 * 12 * 10
    expected = dict.fromkeys(range(20_000), 0) | {
        key + 4 * v: v for v in range(1, 13) for key in range(1, 21, 2)
    }
    assert rows(table.read(), "key", "version") == list(expected.items())
    with pytest.raises(ValueError, match="partitioned by"):
        MergeOnReadTable(spark, str(tmp_path), "key % 3", newest).merge(table.read())


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path):
    updates_df = spark.sql("VALUES (1, 1) AS t(key, version)")
    MergeOnReadTable(spark, str(tmp_path), "key", newest).merge(updates_df)
    table = MergeOnReadTable(spark, str(tmp_path), "key", newest, max_layers=1)
    for _ in range(3):
        table.merge(updates_df)
    assert sorted(int(folder.name[-1]) for folder in tmp_path.iterdir()) == [1, 5, 6, 7]
    assert [int(folder[-1]) for folder in table.unused_folders()] == [1, 5, 6]


def test_registry_challenge_is_idempotent(spark, tmp_path):
    def make_constant_models(*intercepts: float) -> DataFrame:
        values = ", ".join(
            f"({item}L, {intercept}D, 0D, 0D, 0D)"
            for item, intercept in enumerate(intercepts)
        )
        return spark.sql(f"VALUES {values} AS t(item_id, {', '.join(PARAMETERS)})")

    validation_df = spark.range(3).selectExpr(
        "id AS item_id", "1D AS actual", *(f"0D AS {name}" for name in TERMS.values())
    )
    registry = RegressionRegistry(spark, str(tmp_path), buckets=2)
    registry.seed(make_constant_models(3, 2), version=1)
    for _ in range(2):
        registry.challenge(
            make_constant_models(2, 3, 5), version=2, window=validation_df
        )
        assert rows(
            registry.read(),
            "item_id",
            "outcome",
            "model_version",
            "old_mae",
            "new_mae",
            "intercept",
        ) == [
            (0, "promoted", 2, 2, 1, 2),
            (1, "kept", 1, 1, 2, 2),
            (2, "inserted", 2, None, 4, 5),
        ]
