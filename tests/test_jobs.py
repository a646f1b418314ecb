"""End-to-end tests of the training and daily prediction jobs, using the sample files and API pages."""

import re
import shutil
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from gridweek import cli
from gridweek.models.catalog import DEFAULT_CANDIDATES
from gridweek.models.forecaster import load_leaderboard
from gridweek.plans import handover, prediction, training
from gridweek.plans.run_weather import Place
from gridweek.queries import feeds_sql, files_sql, operations, readings_sql
from gridweek.storage.bundles import PREDICTION, RUNUP_DATA, ForecastArchive
from gridweek.storage.model_store import ModelStore
from gridweek.storage.reports import Reports
from tests.support import (
    MIX_HEADER,
    RUN_DATE,
    RUN_MIDNIGHT,
    assert_same_rows,
    assert_valid_deciles,
    make_energy_file,
    hours,
    member,
    pack,
    page,
    rows,
    run_sql,
    to_pandas,
    write_tables,
)

HOUR = ["item_id", "time"]
WEEK = pd.Timedelta(hours=168)


@pytest.fixture(scope="module")
def model_folder(spark, sample_folder, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("model"))
    cli.main(["train", "--training-folder", sample_folder, "--model-folder", folder])
    return folder


@pytest.fixture(scope="module")
def leaderboard(spark, model_folder) -> pd.DataFrame:
    return to_pandas(load_leaderboard(ModelStore(spark, model_folder)), "model_rank")


@pytest.fixture(scope="module")
def frame(sample_folder) -> pd.DataFrame:
    return run_sql(sample_folder, files_sql.BUILD_TRAINING_FRAME)


@pytest.fixture(scope="module")
def measured_later(sample_folder) -> pd.DataFrame:
    actuals_sql = f"SELECT item_id, time, emissionfactor AS actual FROM ({readings_sql.CURRENT}) WHERE source_name = 'mix'"
    return run_sql(sample_folder, actuals_sql).dropna()


def run(
    item_id: int,
    runup_hours: range,
    horizon_hours: range = range(168),
    last: int | None = None,
) -> list[dict]:
    """Build the API pages for one series' daily run. Hours are offsets from midnight on the run date."""
    runup_records = [
        member(RUN_MIDNIGHT + hours(hour), 1, 0.3 + hour % 5 / 100)
        for hour in runup_hours
    ]
    forecast_records = [
        member(RUN_MIDNIGHT + hours(hour), None) for hour in horizon_hours
    ]
    return [
        page(item_id, "mix", runup_records, last),
        page(item_id, "sun", forecast_records, classification=1),
    ]


def assert_beats_seasonal_naive(forecasts: pd.DataFrame, history: pd.DataFrame) -> None:
    history = history.sort_values("time")
    last_day = history.groupby(["item_id", history.time.dt.hour]).emissionfactor.last()
    baseline = last_day.reindex(
        pd.MultiIndex.from_arrays([forecasts.item_id, forecasts.time.dt.hour])
    ).to_numpy()
    assert forecasts.item_id.nunique() >= 10
    assert (forecasts["mean"] - forecasts.actual).abs().mean() < 0.6 * (
        baseline - forecasts.actual
    ).abs().mean()


def test_ensemble_scores_at_least_as_well_as_every_candidate(leaderboard):
    scores = leaderboard.set_index("model_name")
    assert set(scores.index) == {*DEFAULT_CANDIDATES, "ensemble"}
    assert (
        list(scores.model_rank) == list(range(1, 8))
        and scores.wql.is_monotonic_increasing
    )
    assert scores.wql["ensemble"] == scores.wql.min() < scores.wql["seasonal_naive"]
    assert (
        pd.isna(scores.weight["ensemble"])
        and scores.weight.min() >= 0
        and scores.weight.sum() == pytest.approx(1)
    )


def test_validation_uses_the_last_168_training_hours(leaderboard, frame):
    train = frame.query("split == 'train'")
    origin = train.groupby("item_id").time.transform("max") - WEEK
    has_min_history = train.groupby("item_id").time.transform(
        "min"
    ) <= origin - pd.Timedelta(hours=47)
    eligible_ids = train.item_id[
        has_min_history & (train.time <= origin) & train.emissionfactor.notna()
    ].unique()
    validation = train[train.item_id.isin(eligible_ids) & (train.time > origin)]

    assert set(leaderboard.n_series) == {len(eligible_ids)}
    assert set(leaderboard.n_scored) == {validation.emissionfactor.count()}


def test_holdout_values_do_not_leak_into_training(
    spark, sample_folder, frame, leaderboard, tmp_path, reports
):
    restated_files = [
        make_energy_file(
            item_id,
            "electriciteitsmix-new-uur-data.csv",
            MIX_HEADER,
            *(f"u,{time},1,9" for time in times),
        )
        for item_id, times in frame.query("split == 'test'").groupby("item_id").time
    ]
    names = ("energy_files", "station_files", "grid_points")
    tables = {
        name: pd.read_parquet(
            f"{sample_folder}/{name}.parquet", dtype_backend="pyarrow"
        )
        for name in names
    }
    tables = {name: table.to_dict("records") for name, table in tables.items()}
    folder = write_tables(
        tmp_path / "data",
        **tables | {"energy_files": restated_files + tables["energy_files"]},
    )

    assert_same_rows(
        to_pandas(training.train(spark, folder, str(tmp_path / "model"), reports)),
        leaderboard,
    )


def test_training_skips_excluded_models_and_uses_equal_weights_for_short_history(
    spark, tmp_path, reports
):
    files = [
        make_energy_file(
            1,
            "electriciteitsmix-1-uur-data.csv",
            MIX_HEADER,
            "u,2025-01-01 00:00:00,1,0.3",
        )
    ]
    folder = write_tables(tmp_path / "data", energy_files=files)
    excluded = ["direct", "ets", "recursive", "regression", "no such model"]

    result = training.train(spark, folder, str(tmp_path / "model"), reports, excluded)

    assert rows(result, "model_name", "n_series", "wql", "weight") == [
        ("ensemble", 0, None, None),
        ("seasonal_naive", 0, None, 0.5),
        ("theta", 0, None, 0.5),
    ]


def test_saved_model_forecasts_holdout_week(spark, sample_folder, model_folder, frame):
    forecasts = to_pandas(
        operations.validate_on_holdout(spark, sample_folder, model_folder), *HOUR
    )
    train = (
        frame.query("split == 'train'")
        .groupby("item_id")
        .filter(lambda group: group.emissionfactor.count() > 0)
    )

    assert set(forecasts.groupby("item_id").time.nunique()) == {168}
    assert (
        forecasts.groupby("item_id").time.max().to_dict()
        == (train.groupby("item_id").time.max() + WEEK).to_dict()
    )
    assert forecasts.actual.equals(
        forecasts.merge(frame, how="left", on=HOUR).emissionfactor
    )
    assert_valid_deciles(forecasts)
    assert_beats_seasonal_naive(forecasts, train)


def test_daily_job_publishes_ready_series_and_reports_skipped_series(
    spark, sample_folder, model_folder, measured_later, tmp_path, reports
):
    readiness = run_sql(sample_folder, feeds_sql.RUN_READINESS).query(
        "run_date == @RUN_DATE"
    )
    runup = run_sql(sample_folder, feeds_sql.RETRIEVE_RUNUP)

    forecasts = to_pandas(
        prediction.predict(
            spark, sample_folder, RUN_DATE, model_folder, str(tmp_path), reports
        )
    )

    assert forecasts.groupby("item_id").size().to_dict() == dict.fromkeys(
        readiness.item_id[readiness.ready], 168
    )
    assert set(forecasts.forecast_date) == {
        RUN_DATE
    } and forecasts.time.min() == pd.Timestamp(RUN_DATE)
    assert_valid_deciles(forecasts)
    assert_beats_seasonal_naive(forecasts.merge(measured_later), runup)
    assert_same_rows(
        to_pandas(ForecastArchive(spark, str(tmp_path)).read(RUNUP_DATA))[
            runup.columns
        ],
        runup,
    )
    skipped = to_pandas(reports["skipped_series"])
    assert (
        set(skipped.item_id) == set(readiness.item_id[~readiness.ready])
        and skipped.reason.notna().all()
    )


def test_forecasts_unseen_series_with_one_hour_of_history_or_no_covariates(
    spark, model_folder, tmp_path, reports
):
    ready_pages = run(-7, range(-1, 0)) + run(-8, range(-300, 0))
    incomplete_pages = (
        run(-9, range(-9, -1))
        + run(-10, range(-9, 0), range(167))
        + run(-11, range(-9, 0), last=2**31 - 1)
    )
    folder = write_tables(tmp_path / "data", api_pages=ready_pages + incomplete_pages)

    forecasts = to_pandas(
        prediction.predict(
            spark, folder, RUN_DATE, model_folder, str(tmp_path), reports
        )
    )

    assert (
        forecasts.groupby("item_id").size().to_dict() == {-7: 168, -8: 168}
        and forecasts["mean"].between(0.25, 0.4).all()
    )
    assert_valid_deciles(forecasts)
    assert rows(reports["skipped_series"], "item_id", "reason") == [
        (-11, "no emission factor in the run-up (pages are missing)"),
        (-10, "the production forecast does not cover the week"),
        (-9, "the run-up ends early"),
    ]


def test_backfill_reruns_partial_run_and_empty_input_does_not_overwrite_it(
    spark, model_folder, tmp_path, reports
):
    output = str(tmp_path)
    pages = run(1, range(-9, 0))
    empty_dir, partial_dir, complete_dir = (
        write_tables(tmp_path / f"data{n}", api_pages=pages[:n]) for n in range(3)
    )

    assert prediction.predict(
        spark, partial_dir, RUN_DATE, model_folder, output, Reports(spark)
    ).isEmpty()
    assert prediction.backfill(spark, complete_dir, model_folder, output) == [RUN_DATE]
    with pytest.raises(prediction.NoInputDataError):
        prediction.predict(spark, empty_dir, RUN_DATE, model_folder, output, reports)

    assert rows(reports["skipped_dates"], "run_date") == [(RUN_DATE,)]
    assert ForecastArchive(spark, output).read(PREDICTION).count() == 168


def test_returns_latest_and_previous_forecast_per_hour(
    spark, sample_folder, model_folder
):
    latest = to_pandas(
        operations.publish_current_forecasts(spark, sample_folder, model_folder)
    )
    expected_sql = f"""
        SELECT item_id, run_date + to_hours(range) AS time, max(run_date) AS forecast_date,
            'prediction_' || max(run_date) || '.csv' AS path_name, count(*) AS n_forecasts
        FROM ({feeds_sql.RUN_READINESS}), range(168) WHERE ready GROUP BY ALL"""

    assert_same_rows(latest.iloc[:, :5], run_sql(sample_folder, expected_sql))
    assert_valid_deciles(latest)
    assert latest.previous_mean.isna().equals(latest.n_forecasts == 1)
    assert 0 < (latest["mean"] - latest.previous_mean).abs().mean() < 0.05


def test_interrupted_backfill_resumes_and_its_archive_can_be_scored(
    spark, sample_folder, model_folder, measured_later, tmp_path, monkeypatch
):
    output = str(tmp_path)
    original_publish = ForecastArchive.publish

    def publish_or_interrupt(
        archive: ForecastArchive, day: date, *contents: dict
    ) -> None:
        if day == date(2025, 1, 22):
            (tmp_path / f"forecast-{day}" / "version-00000001" / PREDICTION).mkdir(
                parents=True
            )
            raise InterruptedError
        original_publish(archive, day, *contents)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ForecastArchive, "publish", publish_or_interrupt)
        prediction.backfill(spark, sample_folder, model_folder, output)
    assert prediction.backfill(spark, sample_folder, model_folder, output) == [
        date(2025, 1, 22)
    ]
    assert prediction.backfill(spark, sample_folder, model_folder, output) == []

    files = Path(output).glob(f"{PREDICTION}_*.csv/*.csv")
    published = pd.concat(
        pd.read_csv(file, float_precision="round_trip")
        for file in files
        if file.stat().st_size > 99
    )
    joined = published.astype(
        {"time": "datetime64[us]", "forecast_date": "datetime64[us]"}
    ).merge(measured_later)
    joined = joined.assign(
        lead_day=(joined.time - joined.forecast_date).dt.days + 1,
        forecast_date=joined.forecast_date.dt.date,
        error=joined["mean"] - joined.actual,
        miss=(joined["mean"] - joined.actual).abs(),
        inside=joined.actual.between(joined.q10, joined.q90),
    )
    expected = joined.groupby(
        ["forecast_date", "item_id", "lead_day"], as_index=False
    ).agg(
        n_scored=("actual", "size"),
        actual_mean=("actual", "mean"),
        bias=("error", "mean"),
        mae=("miss", "mean"),
        coverage_80=("inside", "mean"),
    )
    result_folder = str(tmp_path / "scores")
    cli.main(
        [
            "score",
            "--data-folder",
            sample_folder,
            "--output-folder",
            output,
            "--result-folder",
            result_folder,
        ]
    )
    assert_same_rows(pd.read_parquet(result_folder), expected)


def test_published_intervals_are_widened_for_production_forecast_error(
    spark, sample_folder, model_folder
):
    keys = ["item_id", "lead_day"]
    report = to_pandas(
        operations.daily_band_coverage(spark, sample_folder, model_folder), *keys
    ).set_index(keys)
    base = report[~report.widened]
    widened = report[report.widened]
    published = to_pandas(
        operations.score_published_forecasts(spark, sample_folder, model_folder)
    )
    published = published.assign(
        inside=published.coverage_80 * published.n_scored
    ).groupby(keys)

    assert widened.n_scored.equals(published.n_scored.sum())
    assert list(widened.coverage_80 * widened.n_scored) == pytest.approx(
        list(published.inside.sum())
    )
    extra_width = (widened.band_width - base.band_width).groupby("lead_day").mean()
    assert (
        extra_width.min() > 0
        and extra_width[7] > 3 * extra_width[1]
        and (widened.coverage_80 >= base.coverage_80).all()
    )


def test_interval_coverage_is_empty_without_ingested_runs(
    spark, model_folder, tmp_path
):
    assert operations.daily_band_coverage(
        spark, write_tables(tmp_path), model_folder
    ).isEmpty()


def test_daily_job_can_use_fixed_weather_location_for_all_series(
    spark, model_folder, tmp_path
):
    packs = [
        pack(99, [7.5] * 177, RUN_MIDNIGHT - hours(9), latitude=52.0, longitude=5.0)
    ]
    pages = run(1, range(-9, 0)) + run(2, range(-9, 0))
    folder = write_tables(tmp_path / "data", api_pages=pages, weather_packs=packs)
    output = str(tmp_path)

    def read_temperatures() -> list[tuple]:
        return rows(ForecastArchive(spark, output).read(RUNUP_DATA), "air_temperature")

    folder_args = [
        "--data-folder",
        folder,
        "--model-folder",
        model_folder,
        "--output-folder",
        output,
    ]
    cli.main(
        ["predict", "--run-date", str(RUN_DATE), *folder_args, "--weather", "52.1,5.4"]
    )
    assert read_temperatures() == [(7.5,)] * 18
    assert (
        prediction.backfill(
            spark, folder, model_folder, output, weather_from=Place(52.1, 5.4)
        )
        == []
    )
    assert (
        prediction.backfill(spark, folder, model_folder, output) == [RUN_DATE]
        and read_temperatures() == [(None,)] * 18
    )


def test_export_writes_three_csv_files_per_series_that_reproduce_the_forecast(
    spark, sample_folder, model_folder, tmp_path, reports
):
    published = prediction.predict(
        spark, sample_folder, RUN_DATE, model_folder, str(tmp_path), reports
    )
    published = to_pandas(published, *HOUR)
    version_dir = Path(
        handover.export_run(spark, str(tmp_path), RUN_DATE, str(tmp_path))
    )
    inputs = run_sql(sample_folder, feeds_sql.BUILD_PREDICTION_INPUTS).query(
        "item_id in @published.item_id"
    )
    inputs = inputs.rename(
        columns={
            "volume_land_wind": "volume_land-wind",
            "volume_sea_wind": "volume_sea-wind",
        }
    )
    expected = {PREDICTION: published} | {
        name: group.drop(columns="dataset") for name, group in inputs.groupby("dataset")
    }

    assert len(list(version_dir.glob("*/*"))) == 3 * published.item_id.nunique()
    for dataset, expected_df in expected.items():
        paths = (
            version_dir / f"item_id={item_id}" / f"{dataset}_{RUN_DATE}.csv"
            for item_id in sorted(set(expected_df.item_id))
        )
        exported_df = pd.concat(
            (pd.read_csv(path, float_precision="round_trip") for path in paths),
            ignore_index=True,
        )
        expected_df = expected_df.drop(
            columns="forecast_date", errors="ignore"
        ).sort_values(HOUR, ignore_index=True)
        pd.testing.assert_frame_equal(
            exported_df.astype(expected_df.dtypes)[expected_df.columns],
            expected_df,
            check_exact=True,
        )

    shutil.copytree(
        version_dir.parent, tmp_path / "elsewhere" / version_dir.parent.name
    )
    lines = to_pandas(
        handover.reproduce_run(
            spark, str(tmp_path / "elsewhere"), RUN_DATE, model_folder
        ),
        *HOUR,
    )
    assert len(lines) == len(published) + len(inputs)
    assert lines.line_no.eq(
        lines.groupby(["item_id", "file_name"]).cumcount() + 1
    ).all()
    forecast = lines[lines.file_name.str.startswith(PREDICTION)]
    assert list(forecast.published_mean) == list(published["mean"])
    assert ((forecast.published_mean - forecast.reproduced_mean).abs() < 1e-12).all()


def test_reproduce_run_detects_tampered_export(spark, model_folder, tmp_path, reports):
    folder = write_tables(tmp_path / "data", api_pages=run(1, range(-9, 0)))
    output = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="No forecast"):
        handover.export_run(spark, output, RUN_DATE, output)
    prediction.predict(spark, folder, RUN_DATE, model_folder, output, reports)
    runup_file = (
        Path(handover.export_run(spark, output, RUN_DATE, output))
        / "item_id=1"
        / f"{RUNUP_DATA}_{RUN_DATE}.csv"
    )

    runup_file.write_text(runup_file.read_text().replace(",0.3", ",1.3"))
    shifted = to_pandas(
        handover.reproduce_run(spark, output, RUN_DATE, model_folder)
    ).dropna(subset="published_mean")
    assert list(shifted.reproduced_mean - shifted.published_mean) == pytest.approx(
        [1] * 168
    )
    runup_file.write_text(runup_file.read_text().replace("emissionfactor", "factor"))
    with pytest.raises(PySparkException, match="Unexpected header"):
        handover.reproduce_run(spark, output, RUN_DATE, model_folder)
    runup_file.unlink()
    with pytest.raises(FileNotFoundError, match="3 files"):
        handover.reproduce_run(spark, output, RUN_DATE, model_folder)


def test_export_is_empty_when_no_series_is_forecast(spark, model_folder, tmp_path):
    folder = write_tables(tmp_path, api_pages=run(1, range(-9, -1)))
    assert operations.export_and_reproduce_run(
        spark, folder, model_folder=model_folder
    ).isEmpty()


def test_jobs_fail_fast_on_missing_folders(spark, sample_folder, tmp_path):
    missing_dir = str(tmp_path / "absent")
    predict_args = [
        "predict",
        "--run-date",
        str(RUN_DATE),
        "--data-folder",
        sample_folder,
        "--model-folder",
        missing_dir,
    ]
    with pytest.raises(NotADirectoryError, match="output"):
        cli.main([*predict_args, "--output-folder", missing_dir])
    with pytest.raises(FileNotFoundError, match=re.escape(missing_dir)):
        cli.main([*predict_args, "--output-folder", str(tmp_path)])
    with pytest.raises(NotADirectoryError, match="training"):
        cli.main(
            ["train", "--training-folder", missing_dir, "--model-folder", missing_dir]
        )
    with pytest.raises(SystemExit):
        cli.main(["train", "--training-folder", sample_folder])


def test_cli_writes_named_query_result(spark, sample_folder, tmp_path):
    folder_args = [
        "--data-folder",
        sample_folder,
        "--result-folder",
        str(tmp_path / "result"),
    ]
    cli.main(["query", "readings.source_code_lookup", *folder_args])
    assert_same_rows(
        pd.read_parquet(tmp_path / "result"),
        run_sql(sample_folder, readings_sql.SOURCE_CODE_LOOKUP),
    )
    with pytest.raises(SystemExit):
        cli.main(["query", "readings.nothing", *folder_args])
