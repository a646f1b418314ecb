"""DuckDB SQL reference implementations of the ``feeds`` queries."""

from gridweek.queries.files_sql import COVARIATES, WIDE_SOURCES, number, nan_to_null

_REQUEST_COLUMNS = "item_id, request_id, source_name, classification, run_date"

_PAGES = """
WITH parsed AS (SELECT *, CASE WHEN status_code = 200 THEN TRY_CAST(body AS JSON) END AS page FROM api_pages)
SELECT *, coalesce(json_type(page, '$."hydra:member"') = 'ARRAY', false) AS good FROM parsed
"""

MEMBERS = rf"""
WITH listed AS (
    SELECT page_id, {_REQUEST_COLUMNS}, json_extract(page, '$."hydra:member"[*]') AS members FROM ({_PAGES}) WHERE good
), numbered AS (
    SELECT * EXCLUDE (members), unnest(members) AS member, generate_subscripts(members, 1)::INT AS member_no FROM listed
), texts AS (
    SELECT *, (member ->> '$.validfrom') AS stamp, (member ->> '$.volume') AS volume_text,
        (member ->> '$.emissionfactor') AS factor_text
    FROM numbered
)
SELECT page_id, {_REQUEST_COLUMNS}, member_no, stamp, try_strptime(stamp[:19], '%Y-%m-%dT%H:%M:%S') AS time,
    {number("volume_text")} AS volume, {number("factor_text")} AS emissionfactor
FROM texts WHERE regexp_matches(stamp, '^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d') AND time IS NOT NULL
"""

FLATTEN_MIX_PAGES = f"""
SELECT page_id, member_no, item_id, run_date, classification, time, volume AS total_volume, emissionfactor
FROM ({MEMBERS}) WHERE source_name = 'mix'
"""

FLATTEN_PRODUCTION_PAGES = f"""
SELECT page_id, member_no, item_id, source_name, run_date, classification, time, volume
FROM ({MEMBERS}) WHERE source_name IN ('sun', 'land-wind', 'sea-wind')
"""

PAGE_MANIFEST = rf"""
WITH pages AS ({_PAGES}), requests AS (
    SELECT {_REQUEST_COLUMNS},
        arg_max_null((page ->> '$."hydra:view"."hydra:last"'), page_id) FILTER (good AND page_no = 1) AS link
    FROM pages GROUP BY ALL
), sized AS (
    SELECT {_REQUEST_COLUMNS}, greatest(1, TRY_CAST(regexp_extract(link, '&page=\+?(\d+)$', 1) AS INT)) AS last_page
    FROM requests
), expected AS (
    SELECT *, unnest(generate_series(1, last_page))::INT AS page_no FROM sized
)
SELECT {_REQUEST_COLUMNS}, page_no, last_page, count(page_id) AS n_attempts, coalesce(bool_or(good), false) AS landed
FROM expected LEFT JOIN pages USING ({_REQUEST_COLUMNS}, page_no) GROUP BY ALL
"""

CANONICAL_TIME = rf"""
WITH stamps AS (
    SELECT item_id, source_name, time,
        coalesce(TRY_CAST(stamp[20] || '1' AS INT)
            * (TRY_CAST(stamp[21:22] AS INT) * 60 + TRY_CAST(stamp[24:25] AS INT)), 0) AS offset_minutes,
        time - to_minutes(offset_minutes) AS utc
    FROM ({MEMBERS}) WHERE regexp_full_match(stamp[20:], '|Z|[+-]([01]\d|2[0-3]):[0-5]\d')
)
SELECT item_id, source_name, offset_minutes, count(*) AS n_members,
    min(time) AS first_wall, max(time) AS last_wall, min(utc) AS first_utc, max(utc) AS last_utc
FROM stamps GROUP BY ALL
"""

_REQUESTED_FILTER = """(classification IN (1, 2) AND source_name IN ('sun', 'land-wind', 'sea-wind')
    OR classification = 2 AND source_name = 'mix')"""

_FEED_HOURS = f"""
WITH current AS (
    FROM ({MEMBERS})
    WHERE {_REQUESTED_FILTER} AND CASE classification
        WHEN 2 THEN time >= run_date - 28 AND time < run_date ELSE time >= run_date AND time < run_date + 7 END
    QUALIFY row_number() OVER (
        PARTITION BY item_id, run_date, source_name, time ORDER BY page_id DESC, member_no DESC) = 1
)
SELECT item_id, run_date, time, CASE classification WHEN 2 THEN 'runup_data' ELSE 'ned_forecast' END AS dataset,
    {WIDE_SOURCES}
FROM current
ANTI JOIN (FROM ({PAGE_MANIFEST}) WHERE NOT landed AND {_REQUESTED_FILTER}) USING (item_id, run_date, classification)
GROUP BY ALL
"""

RETRIEVE_RUNUP = f"""
SELECT * EXCLUDE (run_date, dataset) FROM ({_FEED_HOURS}) WHERE run_date = DATE '2025-01-21' AND dataset = 'runup_data'
"""

RETRIEVE_PRODUCTION_FORECAST = f"""
SELECT item_id, time, volume_sun, volume_land_wind, volume_sea_wind
FROM ({_FEED_HOURS}) WHERE run_date = DATE '2025-01-21' AND dataset = 'ned_forecast'
"""

PACK_ENTRIES = f"""
WITH entries AS (
    SELECT * EXCLUDE (vals), unnest(vals) AS entry, generate_subscripts(vals, 1) - 1 AS steps
    FROM weather_packs
    WHERE interval_s > 0 AND time_end > time_start AND len(vals) = ceil((time_end - time_start) / interval_s)
)
SELECT pack_id, make_timestamp((time_start + steps * interval_s) * 1000000) AS time, item_id, model_name,
    variable_name, {nan_to_null("entry")} AS reading, run_date, interval_s
FROM entries
"""

EXPAND_PACKED_SERIES = f"SELECT * EXCLUDE (run_date, interval_s) FROM ({PACK_ENTRIES})"

_MODEL_TEMPERATURES = f"""
SELECT item_id, run_date, time, reading AS air_temperature
FROM ({PACK_ENTRIES})
WHERE model_name = 'knmi_seamless' AND variable_name = 'temperature_2m' AND interval_s = 3600
QUALIFY pack_id = max(pack_id) OVER (PARTITION BY item_id, run_date) AND time >= run_date - 28 AND time < run_date + 10
"""

WEATHER_WINDOW = f"SELECT * EXCLUDE (run_date) FROM ({_MODEL_TEMPERATURES}) WHERE run_date = DATE '2025-01-21'"

DAILY_INPUTS = f"""
SELECT *, {COVARIATES} FROM ({_FEED_HOURS}) LEFT JOIN ({_MODEL_TEMPERATURES}) USING (item_id, run_date, time)
"""

JOIN_FORECAST_WEATHER = (
    f"SELECT run_date, item_id, time, dataset, air_temperature FROM ({DAILY_INPUTS})"
)

BUILD_PREDICTION_INPUTS = f"SELECT * EXCLUDE (run_date) FROM ({DAILY_INPUTS}) WHERE run_date = DATE '2025-01-21'"

RUN_READINESS = f"""
WITH runs AS (
    SELECT item_id, run_date, count(*) FILTER (NOT landed) AS pages_missing FROM ({PAGE_MANIFEST}) GROUP BY ALL
), weather AS (
    SELECT item_id, run_date, count(air_temperature) AS n_temperatures FROM ({_MODEL_TEMPERATURES}) GROUP BY ALL
)
SELECT item_id, run_date, pages_missing,
    count(*) FILTER (dataset = 'runup_data') AS runup_hours,
    count(emissionfactor) AS factor_hours,
    count(*) FILTER (dataset = 'ned_forecast') AS horizon_hours,
    coalesce(n_temperatures, 0) AS weather_hours,
    factor_hours > 0 AND horizon_hours = 168 AND count(*) FILTER (time = run_date - INTERVAL 1 HOUR) > 0 AS ready
FROM runs LEFT JOIN ({_FEED_HOURS}) USING (item_id, run_date) LEFT JOIN weather USING (item_id, run_date)
GROUP BY item_id, run_date, pages_missing, n_temperatures
"""
