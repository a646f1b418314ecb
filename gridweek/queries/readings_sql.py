"""DuckDB SQL equivalents of the queries in ``readings``."""

from gridweek.queries.feeds_sql import PACK_ENTRIES
from gridweek.queries.files_sql import WIDE_PRODUCTION, WIDE_SOURCES, nan_to_null

LOG = f"""
SELECT * REPLACE ({nan_to_null("volume")} AS volume, {nan_to_null("emissionfactor")} AS emissionfactor),
    validfrom AS time,
    CASE type_code WHEN 1 THEN 'land-wind' WHEN 2 THEN 'sun' WHEN 17 THEN 'sea-wind' WHEN 27 THEN 'mix' END
        AS source_name
FROM grid_readings
"""

HOURLY = (
    f"FROM ({LOG}) WHERE granularity = 5 AND granularitytimezone = 0 AND activity = 1"
)
MEASURED = f"FROM ({HOURLY}) WHERE classification = 2"


def latest_per_key_sql(rows: str, key: str = "item_id, type_code, time") -> str:
    """Return SQL that deduplicates ``rows`` by ``key``, keeping the most recently landed row."""
    return f"FROM ({rows}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY landed_at DESC, reading_id DESC) = 1"


CURRENT = latest_per_key_sql(f"FROM ({MEASURED}) WHERE source_name IS NOT NULL")

SELECT_READINGS = f"""
SELECT reading_id, item_id, source_name, time, volume, emissionfactor
FROM ({MEASURED}) WHERE source_name IS NOT NULL AND time >= DATE '2025-01-01' AND time < DATE '2025-01-15'
"""

SOURCE_CODE_LOOKUP = f"SELECT item_id, type_code, source_name, count(*) AS n_rows FROM ({LOG}) GROUP BY ALL"

ASSEMBLE_SOURCES = f"SELECT item_id, time, {WIDE_SOURCES}, count(*)::INT AS n_sources FROM ({CURRENT}) GROUP BY ALL"

_KNOWN_THAT_MORNING = latest_per_key_sql(
    f"""
    FROM (SELECT *, unnest([DATE '2025-01-20', DATE '2025-01-21', DATE '2025-01-22']) AS run_date FROM ({HOURLY}))
    WHERE source_name IS NOT NULL AND landed_at <= run_date + INTERVAL 6 HOUR""",
    "run_date, item_id, type_code, classification, time",
)

RUNUP_WINDOW = f"""
SELECT run_date, item_id, time, {WIDE_SOURCES}
FROM ({_KNOWN_THAT_MORNING}) WHERE classification = 2 AND time >= run_date - 28 AND time < run_date GROUP BY ALL
"""

HORIZON_WINDOW = f"""
SELECT run_date, item_id, time, {WIDE_PRODUCTION}, min(landed_at) AS oldest_landed_at
FROM ({_KNOWN_THAT_MORNING})
WHERE classification = 1 AND source_name <> 'mix' AND time >= run_date AND time < run_date + 7 GROUP BY ALL
"""

_QUARTERS = latest_per_key_sql(
    f"FROM ({LOG}) WHERE granularity = 4 AND granularitytimezone = 0 AND activity = 1 AND classification = 2"
)

RESAMPLE_TO_HOURLY = f"""
SELECT item_id, type_code, date_trunc('hour', validfrom) AS time, count(q.volume)::INT AS n_quarters,
    sum(q.volume) AS volume,
    sum(q.volume * q.emissionfactor) FILTER (q.volume > 0)
        / sum(q.volume) FILTER (q.volume > 0 AND q.emissionfactor IS NOT NULL) AS emissionfactor,
    count(q.volume) = 4 AS complete
FROM ({_QUARTERS}) q GROUP BY 1, 2, 3
"""

READING_REVISIONS = f"""
WITH starts AS (
    FROM ({MEASURED})
    WINDOW deliveries AS (PARTITION BY item_id, type_code, time ORDER BY landed_at, reading_id)
    QUALIFY row_number() OVER deliveries = 1
        OR volume IS DISTINCT FROM lag(volume) OVER deliveries
        OR emissionfactor IS DISTINCT FROM lag(emissionfactor) OVER deliveries
)
SELECT item_id, type_code, time, (row_number() OVER versions)::INT AS version_no, volume, emissionfactor,
    landed_at AS known_from, lead(landed_at) OVER versions AS known_to
FROM starts WINDOW versions AS (PARTITION BY item_id, type_code, time ORDER BY landed_at, reading_id)
"""

_GREEN = "volume_sun + (volume_land_wind + volume_sea_wind)"

REPLAY_RUNS_AS_KNOWN = f"""
WITH runups AS (SELECT *, emissionfactor AS y, {_GREEN} AS g, (isodow(time) > 5)::DOUBLE AS w FROM ({RUNUP_WINDOW})),
moments AS (
    SELECT run_date, item_id, count(*) AS n_fit, avg(y) AS my, avg(g) AS mg, avg(w) AS mw,
        if(min(g) < max(g), var_pop(g) * (1 + 1e-9), 1) AS gg, if(min(w) < max(w), var_pop(w) * (1 + 1e-9), 1) AS ww,
        covar_pop(g, w) AS gw, covar_pop(g, y) AS gy, covar_pop(w, y) AS wy,
        (gy * ww - wy * gw) / (gg * ww - gw * gw) AS bg, (wy * gg - gy * gw) / (gg * ww - gw * gw) AS bw
    FROM runups WHERE y + g IS NOT NULL GROUP BY run_date, item_id HAVING count(*) >= 48
), scored AS (
    SELECT *, my + bw * ((isodow(time) > 5)::DOUBLE - mw) - actual AS rest
    FROM (SELECT run_date, item_id, time, {_GREEN} AS announced FROM ({HORIZON_WINDOW}))
    JOIN (SELECT item_id, time, {_GREEN} AS measured, emissionfactor AS actual FROM ({ASSEMBLE_SOURCES}))
        USING (item_id, time)
    JOIN moments USING (run_date, item_id) WHERE announced + measured + actual IS NOT NULL
)
SELECT run_date, item_id, (time::DATE - run_date + 1)::INT AS lead_day, n_fit, count(*) AS n_scored,
    avg(abs(rest + bg * (announced - mg))) AS mae_as_known, avg(abs(rest + bg * (measured - mg))) AS mae_hindsight
FROM scored GROUP BY ALL
"""

ARCHIVE_READING_LOG = f"""
SELECT validfrom::DATE AS reading_day, item_id, count(*) AS n_readings,
    count(*) FILTER (landed_at >= DATE '2025-01-21') AS n_added, sum(volume) AS volume_sum,
    max(landed_at) AS last_landed_at
FROM (SELECT DISTINCT * FROM ({LOG})) GROUP BY ALL
"""

_LOCATED = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

WEATHER_BY_LOCATION = f"""
WITH entries AS (
    FROM ({PACK_ENTRIES}) WHERE model_name = 'knmi_seamless' AND variable_name = 'temperature_2m' AND interval_s = 3600
), cells AS (
    SELECT run_date, latitude, longitude, max(pack_id) AS pack_id
    FROM weather_packs SEMI JOIN entries USING (pack_id) WHERE {_LOCATED} GROUP BY ALL
), closest AS (
    SELECT item_id, cells.*,
        2 * 6371 * asin(least(1, sqrt(sin(radians(p.latitude - cells.latitude) / 2) ** 2
            + cos(radians(p.latitude)) * cos(radians(cells.latitude))
                * sin(radians(p.longitude - cells.longitude) / 2) ** 2))) AS distance_km
    FROM (FROM grid_points WHERE {_LOCATED}) p, cells
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY run_date, item_id) + 1e-6
), chosen AS (
    FROM closest QUALIFY row_number() OVER (PARTITION BY run_date, item_id ORDER BY latitude, longitude) = 1
)
SELECT run_date, item_id, time, emissionfactor, {_GREEN} AS volume_green, pack_id, distance_km, air_temperature
FROM (FROM ({RUNUP_WINDOW}) UNION ALL BY NAME FROM ({HORIZON_WINDOW}))
LEFT JOIN chosen USING (run_date, item_id)
LEFT JOIN (SELECT pack_id, time, reading AS air_temperature FROM entries) USING (pack_id, time)
"""
