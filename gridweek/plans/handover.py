"""Export a published run as plain files, and reproduce its forecast from those files and the stored model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridweek.operators.panel import build_panel_at_origin
from gridweek.plans.inputs import RUN_KEYS, origin
from gridweek.plans.prediction import load_daily_forecaster
from gridweek.storage.bundles import (
    DATASETS,
    PREDICTION,
    PRODUCTION_FORECAST,
    RUNUP_DATA,
    ForecastArchive,
)
from gridweek.storage.series_export import SeriesExport
from gridweek.storage.workspace import concurrently, stage

_LINE_COLUMNS = ("item_id", "file_name", "line_no", "time")


def export_run(
    spark: SparkSession, output_folder: str, run_date: date, export_folder: str
) -> str:
    """Write a folder of three files for each series forecast on ``run_date``, and return the export path."""
    archive = ForecastArchive(spark, output_folder)
    export = SeriesExport(spark, export_folder, run_date)
    if run_date not in archive.dates():
        raise FileNotFoundError(
            f"No forecast of {run_date} is published in {output_folder}"
        )
    published_dfs = {name: archive.read(name, [run_date]) for name in DATASETS}
    series_ids_df = published_dfs[PREDICTION].select("item_id").distinct()
    input_dfs = {
        name: published_dfs[name].join(series_ids_df, "item_id", "left_semi")
        for name in (RUNUP_DATA, PRODUCTION_FORECAST)
    }
    return export.write(published_dfs | input_dfs)


def reproduce_run(
    spark: SparkSession, export_folder: str, run_date: date, model_folder: str
) -> DataFrame:
    """Return all exported lines, adding to each prediction line the mean recomputed from the exported inputs.

    Neither the feeds nor the published bundle are read, and no model is trained.
    """
    export = SeriesExport(spark, export_folder, run_date)
    datasets, forecaster = concurrently(
        spark, export.read, lambda: load_daily_forecaster(spark, model_folder)
    )
    inputs_df = stage(
        datasets[RUNUP_DATA].union(datasets[PRODUCTION_FORECAST]), "exported-inputs"
    )
    panel = build_panel_at_origin(
        inputs_df.withColumnRenamed("forecast_date", "run_date"),
        origin(),
        RUN_KEYS,
        forecaster.spec,
    )
    reproduced_df = forecaster.predict(panel).selectExpr(
        "item_id", "time", "mean AS reproduced_mean"
    )
    published_df = datasets[PREDICTION].selectExpr(
        *_LINE_COLUMNS, "mean AS published_mean"
    )
    comparison_df = published_df.join(
        reproduced_df.hint("merge"), ["item_id", "time"], "left"
    )
    return inputs_df.select(
        *_LINE_COLUMNS, "emissionfactor", "volume_green", "air_temperature"
    ).unionByName(comparison_df, True)
