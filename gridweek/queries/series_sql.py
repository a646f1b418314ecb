"""DuckDB SQL equivalents of the queries in ``series``."""

from gridweek.queries.files_sql import COVARIATES, nan_to_null

_FORECAST_MEASURES = (
    "volume_sun",
    "volume_land_wind",
    "volume_sea_wind",
    "air_temperature",
)
_MEASURES = ("total_volume", "emissionfactor", *_FORECAST_MEASURES)


def _raw_rows_sql(table: str, measures: tuple[str, ...]) -> str:
    measure_exprs = ", ".join(f"{nan_to_null(name)} AS {name}" for name in measures)
    return f"SELECT row_id, item_id, hour_start AS time, {measure_exprs} FROM {table}"


def _deduplicated_rows_sql(table: str, measures: tuple[str, ...]) -> str:
    return f"""
    SELECT * EXCLUDE (row_id), {COVARIATES} FROM ({_raw_rows_sql(table, measures)})
    QUALIFY row_number() OVER (PARTITION BY item_id, time ORDER BY row_id DESC) = 1"""


def filled(column: str, partition_by: str = "item_id") -> str:
    """Return a SQL expression that forward-fills, then backfills, a column within each series."""
    return f"""coalesce(
        last_value({column} IGNORE NULLS) OVER (PARTITION BY {partition_by} ORDER BY time),
        arg_min({column}, time) OVER (PARTITION BY {partition_by}))"""


MEASURED_HOURS = _deduplicated_rows_sql("series_hours", _MEASURES)
FORECAST_COVARIATE_HOURS = _deduplicated_rows_sql("covariate_hours", _FORECAST_MEASURES)

SERIES_SPANS = """
SELECT item_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour FROM series_hours GROUP BY item_id
"""

TO_SERIES_FRAME = f"""
SELECT item_id, time, {", ".join(f"arg_max_null(d.{name}, row_id) AS {name}" for name in _MEASURES)},
    count(*) AS n_rows, count(DISTINCT [{", ".join(f"d.{name}" for name in _MEASURES)}]) > 1 AS conflicting
FROM ({_raw_rows_sql("series_hours", _MEASURES)}) d GROUP BY item_id, time
"""

WEEKEND_FLAG = f"SELECT item_id, time, weekend FROM ({MEASURED_HOURS})"

GREEN_VOLUME = f"""
SELECT item_id, time, volume_sun, volume_land_wind, volume_sea_wind, volume_wind, volume_green FROM ({MEASURED_HOURS})
"""

DERIVE_COVARIATES = f"""
SELECT 'past' AS dataset, item_id, time, weekend, volume_wind, volume_green, air_temperature FROM ({MEASURED_HOURS})
UNION ALL
SELECT 'future', item_id, time, weekend, volume_wind, volume_green, air_temperature FROM ({FORECAST_COVARIATE_HOURS})
"""

HOLDOUT_SPLIT = f"""
SELECT item_id, time, emissionfactor,
    (row_number() OVER (PARTITION BY item_id ORDER BY time DESC))::INT AS rows_from_end,
    CASE WHEN rows_from_end <= 168 THEN 'test' ELSE 'train' END AS split
FROM ({MEASURED_HOURS})
"""

_HOURLY_GRID = f"""
FROM (SELECT item_id, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS time FROM ({SERIES_SPANS}))
LEFT JOIN ({MEASURED_HOURS}) USING (item_id, time)
"""

REGULARIZE_HOURLY = f"SELECT item_id, time, {', '.join(_MEASURES)}, weekend IS NOT NULL AS present FROM ({_HOURLY_GRID})"

FILL_MISSING = f"""
SELECT item_id, time, {filled("grid.emissionfactor")} AS emissionfactor,
    {filled("grid.volume_green")} AS volume_green, {filled("grid.air_temperature")} AS air_temperature,
    isodow(time) >= 6 AS weekend, grid.emissionfactor IS NOT NULL AS observed
FROM ({_HOURLY_GRID}) grid
"""

LAG_FEATURES = f"""
SELECT item_id, time, emissionfactor, observed,
    lag(emissionfactor, 1) OVER series AS lag_1,
    lag(emissionfactor, 24) OVER series AS lag_24,
    lag(emissionfactor, 168) OVER series AS lag_168,
    hour(time)::INT AS hour_of_day, (isodow(time) - 1)::INT AS day_of_week, volume_green, air_temperature, weekend
FROM ({FILL_MISSING}) WINDOW series AS (PARTITION BY item_id ORDER BY time)
"""

FUTURE_COVARIATES = f"""
WITH ends AS (
    SELECT item_id, time AS last_hour, volume_green AS last_green, air_temperature AS last_temperature
    FROM ({FILL_MISSING}) QUALIFY time = max(time) OVER (PARTITION BY item_id)
), weeks AS (
    SELECT *, datediff('hour', last_hour, time)::INT AS step
    FROM ends JOIN ({FORECAST_COVARIATE_HOURS}) USING (item_id) WHERE step BETWEEN 1 AND 168
)
SELECT item_id, time, step,
    coalesce(last_value(w.volume_green IGNORE NULLS) OVER so_far, last_green,
        arg_min(w.volume_green, step) OVER series) AS volume_green,
    coalesce(last_value(w.air_temperature IGNORE NULLS) OVER so_far, last_temperature,
        arg_min(w.air_temperature, step) OVER series) AS air_temperature,
    weekend
FROM weeks w
WINDOW series AS (PARTITION BY item_id), so_far AS (PARTITION BY item_id ORDER BY step)
QUALIFY count(*) OVER series = 168
"""
