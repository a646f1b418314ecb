"""Test data builders and result comparison helpers. All rows built here are synthetic."""

import itertools
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gridweek.settings import DECILES
from gridweek.sources.tables import SCHEMAS

NAN = float("nan")
MONDAY = datetime(2024, 3, 4)
RUN_DATE = date(2025, 1, 21)
RUN_MIDNIGHT = datetime(2025, 1, 21)

MIX_HEADER = "granularity,validfrom (UTC),volume (kWh),emissionfactor (kg CO2/kWh)"
VOLUME_HEADER = "granularity,validfrom (UTC),volume (kWh)"
STATION_HEADER = "# STN,YYYYMMDD,   HH,   DD,    T"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

# IDs increase monotonically, so rows built later are treated as ingested later.
_ids = itertools.count(10**9)


def hours(count: float) -> timedelta:
    return timedelta(hours=count)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns),
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given tables as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def series(
    item_id: int, target: Sequence, start: datetime = MONDAY, **measures
) -> list[dict]:
    """Build consecutive hourly rows for one series. Each measure is a sequence or a scalar applied to every row."""
    columns = {
        "emissionfactor": target,
        "total_volume": 1000.0,
        "volume_sun": 0.0,
        "volume_land_wind": 0.0,
        "volume_sea_wind": 0.0,
        "air_temperature": 10.0,
        **measures,
    }
    return [
        {"row_id": next(_ids), "item_id": item_id, "hour_start": start + hours(hour)}
        | {
            name: values[hour] if np.ndim(values) else values
            for name, values in columns.items()
        }
        for hour in range(len(target))
    ]


def make_weather_driven_series(
    item_id: int,
    length: int,
    noise: float = 0.01,
    start: datetime = MONDAY,
    **overrides,
) -> list[dict]:
    """Build a series whose target drops by 0.0004 per kWh of green volume, 0.03 on weekends and 0.002 per degree."""
    rng = np.random.default_rng(abs(item_id))
    wind = np.abs(200 + np.cumsum(rng.normal(0, 15, length))).round()
    sun = np.maximum(0, -150 * np.cos(np.arange(length) * 2 * np.pi / 24)).round()
    temperature = (8 + np.cumsum(rng.normal(0, 0.4, length))).round(1)
    is_weekend = pd.date_range(start, periods=length, freq="h").weekday.to_numpy() >= 5
    target = (
        0.6
        - 0.0004 * (sun + wind)
        - 0.03 * is_weekend
        - 0.002 * temperature
        + rng.normal(0, noise, length)
    )
    measures = {
        "volume_sun": sun,
        "volume_land_wind": wind,
        "air_temperature": temperature,
    }
    return series(item_id, target, start, **measures | overrides)


def make_energy_file(
    item_id: int, name: str, *lines: str, end: str = "\n", **columns
) -> dict:
    text = "".join(line + end for line in lines)
    row = {
        "file_id": next(_ids),
        "item_id": item_id,
        "file_name": name,
        "file_text": text,
    }
    return row | {"landed_at": datetime(2025, 1, 13)} | columns


def make_station_file(
    station_id: int,
    *lines: str,
    header: str = STATION_HEADER,
    end: str = "\n",
    **columns,
) -> dict:
    text = "".join(
        line + end for line in (*["260,20240101,1,0,999"] * 30, "", header, *lines)
    )
    row = {
        "file_id": next(_ids),
        "station_id": station_id,
        "file_name": f"uurgeg_{station_id}_2021-2030.txt",
    }
    return row | {"file_text": text, "landed_at": datetime(2025, 1, 13)} | columns


def member(
    time: datetime | str | None, volume: object = 1, emissionfactor: object = 0.3
) -> dict:
    timestamp = f"{time.isoformat()}+00:00" if isinstance(time, datetime) else time
    return {
        "@type": "Slot",
        "validfrom": timestamp,
        "volume": volume,
        "emissionfactor": emissionfactor,
    }


def page(
    item_id: int, source: str, members: object = (), last: object = None, **columns
) -> dict:
    """Build a row for one API page fetch. Defaults to a successful single-page request for measured data."""
    view = {} if last is None else {"hydra:last": f"/slots?point=0&page={last}"}
    row = {
        "page_id": next(_ids),
        "item_id": item_id,
        "source_name": source,
        "request_id": f"request-{source}",
    }
    row |= {
        "classification": 2,
        "run_date": RUN_DATE,
        "page_no": 1,
        "status_code": 200,
        "fetched_at": RUN_MIDNIGHT,
    }
    return (
        row
        | {"body": json.dumps({"hydra:member": members, "hydra:view": view})}
        | columns
    )


def pack(
    item_id: int,
    vals: list | None,
    start: datetime = RUN_MIDNIGHT,
    step: int = 3600,
    **columns,
) -> dict:
    start_epoch = int(start.replace(tzinfo=UTC).timestamp())
    row = {
        "pack_id": next(_ids),
        "item_id": item_id,
        "run_date": RUN_DATE,
        "fetched_at": RUN_MIDNIGHT,
        "vals": vals,
    }
    row |= {
        "model_name": "knmi_seamless",
        "variable_name": "temperature_2m",
        "interval_s": step,
    }
    return (
        row
        | {"time_start": start_epoch, "time_end": start_epoch + step * len(vals or [0])}
        | columns
    )


def reading(
    item_id: int,
    type_code: int,
    time: datetime,
    volume: float | None,
    landed: datetime,
    **columns,
) -> dict:
    row = {
        "reading_id": next(_ids),
        "item_id": item_id,
        "type_code": type_code,
        "validfrom": time,
        "volume": volume,
    }
    row |= {
        "granularity": 5,
        "granularitytimezone": 0,
        "classification": 2,
        "activity": 1,
        "landed_at": landed,
    }
    return row | columns


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table().to_pandas()


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, **tolerances: float
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats may differ by rounding or a per-column tolerance."""
    assert list(actual.columns) == list(expected.columns)
    sort_columns = sorted(
        actual.columns, key=lambda column: actual[column].dtype.kind == "f"
    )
    actual, expected = (
        pdf.sort_values(sort_columns, ignore_index=True) for pdf in (actual, expected)
    )
    for column, tolerance in tolerances.items():
        np.testing.assert_allclose(
            actual.pop(column), expected.pop(column), rtol=1e-8, atol=tolerance
        )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-8, atol=1e-11
    )


def assert_valid_deciles(forecasts: pd.DataFrame) -> None:
    assert np.isfinite(forecasts[["mean", *DECILES]].to_numpy()).all()
    assert (np.diff(forecasts[list(DECILES)].to_numpy()) >= 0).all()
