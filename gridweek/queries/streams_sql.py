"""DuckDB SQL for the expected output of the jobs in ``streams`` once they have processed all input."""

from gridweek.queries.feeds_sql import MEMBERS
from gridweek.queries.files_sql import COVARIATES, WIDE_PRODUCTION
from gridweek.queries.forecasts_sql import MODELS
from gridweek.queries.readings_sql import (
    CURRENT,
    HOURLY,
    LOG,
    MEASURED,
    latest_per_key_sql,
)
from gridweek.queries.series_sql import MEASURED_HOURS, SERIES_SPANS, filled

STREAM_INGEST_PAGES = f"""
SELECT item_id, source_name, classification, time, volume,
    CASE WHEN source_name = 'mix' THEN emissionfactor END AS emissionfactor, page_id
FROM ({MEMBERS}) WHERE source_name IN ('mix', 'sun', 'land-wind', 'sea-wind')
QUALIFY row_number() OVER (
    PARTITION BY item_id, source_name, classification, time ORDER BY page_id DESC, member_no DESC) = 1
"""

_READING_KEY = "item_id, type_code, granularity, granularitytimezone, classification, activity, validfrom"

STREAM_UPSERT_READINGS = f"""
SELECT {_READING_KEY}, reading_id, landed_at, volume, emissionfactor, first_landed_at
FROM ({latest_per_key_sql(f"SELECT *, min(landed_at) OVER (PARTITION BY {_READING_KEY}) AS first_landed_at FROM ({LOG})", _READING_KEY)})
"""

STREAM_GREEN_VOLUME = f"""
WITH arrivals AS (
    SELECT item_id, type_code, time, min(landed_at) AS first_landed_at FROM ({MEASURED}) GROUP BY ALL
), complete AS (
    SELECT item_id, time, {WIDE_PRODUCTION}, max(first_landed_at) AS complete_at
    FROM ({CURRENT}) JOIN arrivals USING (item_id, type_code, time)
    WHERE source_name <> 'mix' GROUP BY ALL HAVING count(*) = 3
)
SELECT item_id, time, volume_wind, volume_green, weekend, complete_at FROM (SELECT *, {COVARIATES} FROM complete)
"""

STREAM_DAILY_FACTOR = f"""
SELECT item_id, time::DATE AS reading_day, count(*) AS n_hours, sum(volume) AS total_kwh,
    sum(volume * emissionfactor) AS co2_kg, co2_kg / total_kwh AS weighted_factor
FROM ({CURRENT}) WHERE source_name = 'mix' AND volume > 0 AND emissionfactor IS NOT NULL GROUP BY 1, 2
"""

STREAM_FORECAST_ERRORS = f"""
SELECT item_id, source_name, time, f.landed_at AS issued_at, f.volume AS forecast_volume, m.volume AS actual_volume,
    f.volume - m.volume AS volume_error
FROM ({latest_per_key_sql(f"FROM ({HOURLY}) WHERE classification = 1 AND source_name <> 'mix' AND landed_at < time")}) f
JOIN ({CURRENT}) m USING (item_id, source_name, time)
"""

STREAM_FEED_OUTAGES = f"""
WITH deliveries AS (
    SELECT item_id, type_code, landed_at, max(validfrom) AS newest,
        landed_at > lag(landed_at) OVER (PARTITION BY item_id, type_code ORDER BY landed_at) + INTERVAL 36 HOUR
            AS resumed
    FROM ({MEASURED}) GROUP BY item_id, type_code, landed_at
), numbered AS (
    SELECT *, count(*) FILTER (resumed) OVER (PARTITION BY item_id, type_code ORDER BY landed_at) AS session_no
    FROM deliveries
)
SELECT item_id, type_code, min(landed_at) AS session_start, max(landed_at) AS session_end, count(*) AS n_deliveries,
    max(newest) AS newest_validfrom
FROM numbered GROUP BY item_id, type_code, session_no
"""

STREAM_ROLLING_FORECAST = f"""
WITH runups AS (
    FROM ({MEASURED_HOURS}) JOIN ({SERIES_SPANS}) USING (item_id) WHERE time > last_hour - INTERVAL 672 HOUR
), grid AS (
    SELECT item_id, unnest(generate_series(min(r.time), max(r.time), INTERVAL 1 HOUR)) AS time
    FROM runups r GROUP BY item_id
), past AS (
    SELECT item_id, 0 AS fold, time, {filled("emissionfactor")} AS y, 0 AS g, 0 AS w, 0 AS a
    FROM grid LEFT JOIN runups USING (item_id, time)
), ahead AS (
    SELECT item_id, fold, 0 AS step, g, w, a FROM past LIMIT 0
), {MODELS}
SELECT item_id, time, step, mean, sigma FROM points WHERE model_name = 'theta'
"""
