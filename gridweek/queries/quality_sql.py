"""DuckDB SQL reference implementations of the ``quality`` queries that have exact results."""

from gridweek.queries.feeds_sql import WEATHER_WINDOW
from gridweek.queries.files_sql import STATION_TEMPERATURES, UPSERT_HISTORY_FILES
from gridweek.queries.forecasts_sql import WHOLE_SERIES
from gridweek.queries.readings_sql import CURRENT, HOURLY, latest_per_key_sql
from gridweek.queries.series_sql import FILL_MISSING, MEASURED_HOURS, SERIES_SPANS

GAP_REPORT = f"""
WITH readings AS ({CURRENT}), grid AS (
    SELECT item_id, source_name, unnest(generate_series(min(r.time), max(r.time), INTERVAL 1 HOUR)) AS time
    FROM readings r GROUP BY item_id, source_name
), missing AS (
    SELECT *, time - to_hours(row_number() OVER (PARTITION BY item_id, source_name ORDER BY time)) AS run
    FROM grid LEFT JOIN readings USING (item_id, source_name, time) WHERE volume IS NULL
)
SELECT item_id, source_name, min(time) AS gap_start, max(time) AS gap_end, count(*) AS n_hours,
    count(*) - count(reading_id) AS n_absent
FROM missing GROUP BY item_id, source_name, run
"""

_DAILY_FORECASTS = latest_per_key_sql(
    f"FROM ({HOURLY}) WHERE classification = 1 AND source_name <> 'mix'",
    "item_id, type_code, time, landed_at::DATE",
)

PRODUCTION_FORECAST_ACCURACY = f"""
SELECT item_id, source_name, (time::DATE - f.landed_at::DATE + 1)::INT AS lead_day, count(*) AS n_pairs,
    avg(f.volume - m.volume) AS bias, avg(abs(f.volume - m.volume)) AS mae,
    sum(abs(f.volume - m.volume)) / nullif(sum(abs(m.volume)), 0) AS wape
FROM ({_DAILY_FORECASTS}) f JOIN ({CURRENT}) m USING (item_id, source_name, time)
WHERE lead_day BETWEEN 1 AND 7 AND f.volume IS NOT NULL AND m.volume IS NOT NULL GROUP BY ALL
"""

RECONCILE_FILES_WITH_FEED = f"""
SELECT item_id, source_name, count(files.volume + feed.volume) AS n_both,
    count(*) FILTER (feed.volume IS NULL) AS n_files_only, count(*) FILTER (files.volume IS NULL) AS n_feed_only,
    count(*) FILTER (files.volume <> feed.volume) AS n_differ, max(abs(files.volume - feed.volume)) AS max_abs_diff
FROM (FROM ({UPSERT_HISTORY_FILES}) WHERE volume IS NOT NULL) files
FULL JOIN (FROM ({CURRENT}) WHERE volume IS NOT NULL) feed USING (item_id, source_name, time)
GROUP BY ALL
"""

WEATHER_SOURCE_SKEW = f"""
SELECT item_id, station_id, count(*) AS n_hours, avg(d) AS bias, sqrt(avg(d * d)) AS rmse, max(abs(d)) AS max_abs_diff
FROM (
    SELECT item_id, station_id, modelled.air_temperature - observed.air_temperature AS d
    FROM ({WEATHER_WINDOW}) modelled JOIN grid_points USING (item_id)
    JOIN ({STATION_TEMPERATURES}) observed USING (station_id, time)
) WHERE d IS NOT NULL GROUP BY ALL
"""

EMISSION_TOTALS = f"""
SELECT item_id, grain, date_trunc(grain, time)::DATE AS period_start, count(*) AS n_hours,
    sum(total_volume) AS total_kwh, sum(total_volume * emissionfactor) AS co2_kg, co2_kg / total_kwh AS weighted_factor,
    sum(volume_green) / sum(total_volume) FILTER (volume_green IS NOT NULL) AS green_share
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM ({MEASURED_HOURS}))
WHERE total_volume > 0 AND emissionfactor IS NOT NULL GROUP BY 1, 2, 3
"""

COVARIATE_DRIFT = f"""
WITH samples AS (
    SELECT item_id, time > last_hour - INTERVAL 672 HOUR AS recent,
        unnest(['emissionfactor', 'air_temperature', 'volume_green']) AS measure_name,
        unnest([emissionfactor, air_temperature, volume_green]) AS value
    FROM ({MEASURED_HOURS}) JOIN ({SERIES_SPANS}) USING (item_id)
), counted AS (
    SELECT item_id, measure_name, value, count(*) FILTER (NOT recent) AS n_old, count(*) FILTER (recent) AS n_new
    FROM samples WHERE value IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, sum(n_old) OVER so_far / sum(n_old) OVER whole - sum(n_new) OVER so_far / sum(n_new) OVER whole AS gap
    FROM counted
    WINDOW whole AS (PARTITION BY item_id, measure_name), so_far AS (PARTITION BY item_id, measure_name ORDER BY value)
)
SELECT item_id, measure_name, sum(n_old)::BIGINT AS n_earlier, sum(n_new)::BIGINT AS n_recent,
    sum(n_old * value) / n_earlier AS mean_earlier, sum(n_new * value) / n_recent AS mean_recent,
    max(abs(gap)) AS ks_distance
FROM shares GROUP BY item_id, measure_name HAVING n_earlier > 0 AND n_recent > 0
"""

SEASONAL_AUTOCORRELATION = f"""
WITH centred AS (
    SELECT item_id, time, emissionfactor - avg(emissionfactor) OVER series AS swing
    FROM ({FILL_MISSING}) WINDOW series AS (PARTITION BY item_id)
    QUALIFY min(emissionfactor) OVER series < max(emissionfactor) OVER series
), shifted AS (
    SELECT item_id, time + to_hours(lag_hours) AS time, lag_hours, swing AS earlier
    FROM (SELECT *, unnest(range(1, 169))::INT AS lag_hours FROM centred)
)
SELECT item_id, lag_hours, count(*) AS n_pairs, sum(swing * earlier) / any_value(total) AS autocorrelation
FROM centred JOIN shifted USING (item_id, time)
JOIN (SELECT item_id, sum(swing * swing) AS total FROM centred GROUP BY item_id) USING (item_id)
GROUP BY ALL
"""

FLAG_FACTOR_OUTLIERS = f"""{WHOLE_SERIES}, observed AS (
    SELECT item_id, time, y, r, r - median(r) OVER (PARTITION BY item_id) AS distance
    FROM residuals JOIN past USING (item_id, time) WHERE observed
)
SELECT item_id, time, y AS emissionfactor, y - r AS expected, distance / (1.4826 * d) AS score
FROM (SELECT *, median(abs(distance)) OVER (PARTITION BY item_id) AS d FROM observed)
WHERE d >= 1e-6 AND abs(score) > 4
"""
