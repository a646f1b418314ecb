"""Schemas and readers for the landing tables in a data folder, each stored as ``<name>.parquet`` (file or folder)."""

from pyspark.sql import DataFrame, SparkSession

from gridweek.storage.paths import Location

SCHEMAS = {
    "grid_points": "item_id bigint, point_name string, station_id bigint, latitude double, longitude double",
    "energy_files": "file_id bigint, item_id bigint, file_name string, landed_at timestamp_ntz, file_text string",
    "station_files": """
        file_id bigint, station_id bigint, file_name string, landed_at timestamp_ntz, file_text string""",
    "api_pages": """
        page_id bigint, item_id bigint, request_id string, source_name string, classification int,
        run_date date, page_no int, status_code int, fetched_at timestamp_ntz, body string""",
    "weather_packs": """
        pack_id bigint, item_id bigint, run_date date, fetched_at timestamp_ntz, latitude double,
        longitude double, model_name string, variable_name string, time_start bigint, time_end bigint,
        interval_s int, vals array<double>""",
    "grid_readings": """
        reading_id bigint, item_id bigint, type_code int, granularity int, granularitytimezone int,
        classification int, activity int, validfrom timestamp_ntz, volume double, emissionfactor double,
        landed_at timestamp_ntz""",
    "series_hours": """
        row_id bigint, item_id bigint, hour_start timestamp_ntz, total_volume double, emissionfactor double,
        volume_sun double, volume_land_wind double, volume_sea_wind double, air_temperature double""",
    "covariate_hours": """
        row_id bigint, item_id bigint, hour_start timestamp_ntz, volume_sun double, volume_land_wind double,
        volume_sea_wind double, air_temperature double""",
}


def table_exists(spark: SparkSession, folder: str, table_name: str) -> bool:
    return _table_location(spark, folder, table_name).exists()


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, converting NaN to null so that missing values are always null."""
    return nan_as_null(read_raw_table(spark, folder, table_name))


def read_raw_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        _table_location(spark, folder, table_name).path
    )


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a streaming file source."""
    location = _table_location(spark, folder, table_name)
    if not location.exists():
        raise FileNotFoundError(location.path)
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a folder or a glob, so a single file is passed as a glob matching only that file.
    path = (
        location.path
        if location.is_folder()
        else (Location(spark, folder) / f"{{{location.name}}}").path
    )
    return nan_as_null(reader.parquet(path))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions. Use for rows that are expensive to parse.

    Raw text compresses so well that a single split can take minutes to process. A scan with enough partitions
    is returned unchanged, so large inputs are never shuffled here.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def nan_as_null(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
            for name, dtype in df.dtypes
        )
    )


def _table_location(spark: SparkSession, folder: str, table_name: str) -> Location:
    return Location(spark, folder) / f"{table_name}.parquet"
