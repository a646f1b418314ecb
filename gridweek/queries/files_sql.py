"""DuckDB SQL reference implementations of the ``files`` queries."""


def number(text_expr: str) -> str:
    """Return a SQL expression that parses a string as a finite decimal number, or null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST({text_expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def nan_to_null(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


WIDE_PRODUCTION = """
    max(volume) FILTER (source_name = 'sun') AS volume_sun,
    max(volume) FILTER (source_name = 'land-wind') AS volume_land_wind,
    max(volume) FILTER (source_name = 'sea-wind') AS volume_sea_wind"""

WIDE_SOURCES = f"""
    max(volume) FILTER (source_name = 'mix') AS total_volume,
    max(emissionfactor) FILTER (source_name = 'mix') AS emissionfactor, {WIDE_PRODUCTION}"""

COVARIATES = """
    isodow(time) >= 6 AS weekend,
    volume_land_wind + volume_sea_wind AS volume_wind,
    volume_sun + (volume_land_wind + volume_sea_wind) AS volume_green"""

_EXPORTS = r"""
WITH named AS (
    SELECT *, CASE
        WHEN regexp_full_match(file_name, '(?s)(electriciteitsmix|zon|wind|zeewind)-.*-uur-data\.csv') THEN 'history'
        WHEN regexp_full_match(file_name, '(?s)(zon|wind|zeewind)-uur-voorspelling.*\.csv') THEN 'forecast'
    END AS kind
    FROM energy_files
), split AS (
    SELECT file_id, item_id, landed_at, kind,
        CASE WHEN kind IS NOT NULL THEN CASE split_part(file_name, '-', 1)
            WHEN 'zon' THEN 'sun' WHEN 'wind' THEN 'land-wind' WHEN 'zeewind' THEN 'sea-wind' ELSE 'mix'
        END END AS source_name,
        [
            [
                regexp_replace(field, '^ *"(.*)" *$', '\1')
                FOR field IN regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)
            ]
            FOR line IN string_split(replace(ltrim(file_text, chr(65279)), chr(13) || chr(10), chr(10)), chr(10))
            IF trim(line) <> ''
        ] AS records
    FROM named
)
SELECT *,
    list_position(records[1], 'validfrom (UTC)') AS time_at,
    list_position(records[1], 'volume (kWh)') AS volume_at,
    CASE WHEN source_name = 'mix' THEN list_position(records[1], 'emissionfactor (kg CO2/kWh)') END AS factor_at,
    CASE WHEN kind IS NULL THEN 'ignored'
         WHEN time_at > 0 AND volume_at > 0 AND (source_name <> 'mix' OR factor_at > 0) THEN 'read'
         ELSE 'rejected' END AS status
FROM split
"""

_EXPORT_LINES = rf"""
SELECT file_id, item_id, landed_at, kind, source_name,
    CASE WHEN regexp_full_match(trim(fields[time_at]), '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
         THEN try_strptime(trim(fields[time_at]), '%Y-%m-%d %H:%M:%S') END AS time,
    {number("fields[volume_at]")} AS volume,
    {number("fields[factor_at]")} AS emissionfactor
FROM (SELECT * EXCLUDE (records), unnest(records[2:]) AS fields FROM ({_EXPORTS}) WHERE status = 'read')
"""

_ACCEPTED_LINES = f"SELECT * FROM ({_EXPORT_LINES}) WHERE time IS NOT NULL"

SCAN_FILE_SET = f"""
SELECT file_id, files.item_id, files.kind, files.source_name, status,
    CASE WHEN status = 'read' THEN count(time) END AS n_rows,
    CASE WHEN status = 'read' THEN count(lines.kind) - count(time) END AS n_rejected,
    min(time) AS first_time, max(time) AS last_time
FROM ({_EXPORTS}) files LEFT JOIN ({_EXPORT_LINES}) lines USING (file_id)
GROUP BY 1, 2, 3, 4, 5
"""

SCAN_MIX_CSV = f"""
SELECT file_id, item_id, time, volume AS total_volume, emissionfactor FROM ({_ACCEPTED_LINES}) WHERE source_name = 'mix'
"""

SCAN_PRODUCTION_CSV = f"""
SELECT file_id, item_id, kind, source_name, time, volume FROM ({_ACCEPTED_LINES}) WHERE source_name <> 'mix'
"""

UNION_BATCHES = f"""
SELECT item_id, source_name, time, volume, emissionfactor FROM ({_ACCEPTED_LINES}) WHERE kind = 'history'
"""

_PRODUCTION_MERGE = """
    (SELECT item_id, time, volume AS volume_sun FROM lines WHERE source_name = 'sun')
    FULL JOIN (SELECT item_id, time, volume AS volume_land_wind FROM lines WHERE source_name = 'land-wind')
        USING (item_id, time)
    FULL JOIN (SELECT item_id, time, volume AS volume_sea_wind FROM lines WHERE source_name = 'sea-wind')
        USING (item_id, time)"""

MERGE_HISTORY = f"""
WITH lines AS ({UNION_BATCHES})
SELECT item_id, time, total_volume, emissionfactor, volume_sun, volume_land_wind, volume_sea_wind
FROM {_PRODUCTION_MERGE}
    FULL JOIN (SELECT item_id, time, volume AS total_volume, emissionfactor FROM lines WHERE source_name = 'mix')
        USING (item_id, time)
"""

MERGE_FORECAST_FILES = f"""
WITH lines AS (SELECT * FROM ({_ACCEPTED_LINES}) WHERE kind = 'forecast')
SELECT item_id, time, volume_sun, volume_land_wind, volume_sea_wind FROM {_PRODUCTION_MERGE}
"""

FORECAST_FILE_REVISIONS = f"""
WITH per_file AS (
    SELECT item_id, source_name, time, file_id, max(volume) AS volume
    FROM ({_ACCEPTED_LINES}) WHERE kind = 'forecast' GROUP BY ALL
), dated AS (
    SELECT *, (time::DATE - min(time::DATE) OVER (PARTITION BY file_id) + 1)::INT AS lead_day FROM per_file
), wide AS (
    SELECT item_id, time, lead_day, {WIDE_PRODUCTION}
    FROM (FROM dated QUALIFY file_id = max(file_id) OVER (PARTITION BY item_id, source_name, time, lead_day))
    WHERE lead_day <= 7 GROUP BY ALL
), issues AS (
    UNPIVOT (SELECT *, {COVARIATES}, min(lead_day) OVER (PARTITION BY item_id, time) AS against_day FROM wide)
    ON COLUMNS('^volume_') INTO NAME covariate VALUE volume
)
SELECT item_id, covariate, earlier.lead_day, against_day, count(*) AS n_hours,
    2 * sum(earlier.volume - later.volume) / sum(earlier.volume + later.volume) AS bias,
    2 * sum(abs(earlier.volume - later.volume)) / sum(earlier.volume + later.volume) AS distance
FROM issues earlier JOIN issues later USING (item_id, time, covariate, against_day)
WHERE later.lead_day = against_day AND earlier.lead_day > against_day
    AND least(earlier.volume, later.volume) >= 0 AND earlier.volume + later.volume > 0
GROUP BY ALL
"""

UPSERT_HISTORY_FILES = f"""
WITH per_file AS (
    SELECT item_id, source_name, time, file_id, landed_at >= TIMESTAMP '2025-01-14' AS second_load,
        max(volume) AS volume, max(emissionfactor) AS emissionfactor
    FROM ({_ACCEPTED_LINES}) WHERE kind = 'history' GROUP BY ALL
)
SELECT item_id, source_name, time, volume, emissionfactor, file_id,
    CASE WHEN bool_and(second_load) OVER same_hour THEN 'inserted'
         WHEN second_load THEN 'updated' ELSE 'kept' END AS outcome
FROM per_file
WINDOW same_hour AS (PARTITION BY item_id, source_name, time)
QUALIFY file_id = max(file_id) OVER same_hour
"""

_STATION_LINES = rf"""
WITH split AS (
    SELECT file_id, station_id,
        [
            [trim(field) FOR field IN string_split(line, ',')]
            FOR line IN string_split(replace(file_text, chr(13) || chr(10), chr(10)), chr(10))
        ] AS records
    FROM station_files
), lines AS (
    SELECT file_id, station_id, records[32] AS names, unnest(records[33:]) AS fields
    FROM split WHERE list_has_all(records[32], ['YYYYMMDD', 'HH', 'T'])
)
SELECT file_id, station_id,
    fields[list_position(names, 'YYYYMMDD')] AS day,
    fields[list_position(names, 'HH')] AS closing_hour,
    fields[list_position(names, 'T')] AS tenths,
    CASE WHEN regexp_full_match(day, '\d{{8}}') AND regexp_full_match(closing_hour, '\+?\d+')
            AND TRY_CAST(closing_hour AS INT) BETWEEN 1 AND 24
         THEN try_strptime(day, '%Y%m%d') + to_hours(TRY_CAST(closing_hour AS INT) - 1) END AS time,
    {number("tenths")} / 10 AS air_temperature
FROM lines WHERE fields <> ['']
"""

SCAN_STATION_HOURLY = f"""
SELECT file_id, station_id, time, air_temperature FROM ({_STATION_LINES}) WHERE time IS NOT NULL
"""

HOUR_ENDING_TO_TIME = (
    f"SELECT file_id, station_id, day, closing_hour, time FROM ({_STATION_LINES})"
)

TENTHS_TO_DEGREES = f"""
SELECT station_id, tenths, air_temperature, count(*) AS n_lines
FROM ({_STATION_LINES}) WHERE time IS NOT NULL GROUP BY ALL
"""

STATION_TEMPERATURES = f"""
SELECT station_id, time, max(air_temperature) AS air_temperature
FROM (FROM ({SCAN_STATION_HOURLY}) QUALIFY file_id = max(file_id) OVER (PARTITION BY station_id, time))
GROUP BY ALL
"""

JOIN_OBSERVED_WEATHER = f"""
SELECT hours.*, air_temperature
FROM (SELECT item_id, time, {WIDE_SOURCES} FROM ({UPSERT_HISTORY_FILES}) GROUP BY ALL) hours
LEFT JOIN grid_points USING (item_id)
LEFT JOIN ({STATION_TEMPERATURES}) USING (station_id, time)
"""

BUILD_TRAINING_FRAME = f"""
SELECT *, {COVARIATES},
    CASE WHEN row_number() OVER (PARTITION BY item_id ORDER BY time DESC) <= 168 THEN 'test' ELSE 'train' END AS split
FROM ({JOIN_OBSERVED_WEATHER})
"""

RESTORE_DOWNLOADS = rf"""
SELECT file_id, file_name, coalesce(strlen(file_text), 0) AS n_bytes, catalogue.* EXCLUDE (file_id)
FROM energy_files JOIN ({SCAN_FILE_SET}) catalogue USING (file_id)
WHERE NOT regexp_matches(file_name, '^$|^[._]|[/\\:\x00-\x1f]|\._COPYING_$') AND strlen(file_name) <= 255
"""
