"""DuckDB SQL reference implementations of the ``forecasts`` queries that have exact results."""

from statistics import NormalDist

from gridweek.queries.series_sql import (
    FILL_MISSING,
    FUTURE_COVARIATES,
    MEASURED_HOURS,
    SERIES_SPANS,
)

PERCENTS = range(10, 100, 10)
NORMAL_DECILES = ", ".join(
    f"mean + '{NormalDist().inv_cdf(p / 100)!r}'::DOUBLE * sigma AS q{p}"
    for p in PERCENTS
)
FITTED = "intercept + coalesce(cg * g, 0) + coalesce(cw * w, 0) + coalesce(ca * a, 0)"

# CTEs for the five classical models. The inputs are ``past`` (item_id, fold, time, y, and the covariates
# g, w, a) and ``ahead`` (item_id, fold, step, g, w, a); the output is ``points``.
MODELS = f"""
hours AS (
    SELECT *, row_number() OVER (PARTITION BY item_id, fold ORDER BY time) AS t FROM past WHERE y IS NOT NULL
), all_series AS (
    SELECT item_id, fold, count(*) AS n, max(time) AS origin, list(y ORDER BY t) AS ys FROM hours GROUP BY ALL
), series AS (
    FROM all_series WHERE n >= 48
), steps AS (
    SELECT item_id, fold, n, origin, unnest(range(1, 169))::INT AS step FROM all_series
), naive AS (
    SELECT item_id, fold, step, last_day[(step - 1) % 24 + 1] AS mean, s * sqrt((step - 1) // 24 + 1) AS sigma
    FROM (
        SELECT item_id, fold, ys[-24:] AS last_day,
            sqrt(list_avg([(pair[1] - pair[2]) ** 2 FOR pair IN list_zip(ys[25:], ys[:-25])])) AS s
        FROM series
    ) JOIN steps USING (item_id, fold)
), smoothed AS (
    -- The state is the sum of squared errors, the level, and the last 24 seasonal terms.
    SELECT item_id, fold, alpha, gamma,
        list_reduce(
            [[v] FOR v IN ys[25:]],
            lambda s, v: [s[1] + (v[1] - s[2] - s[3]) ** 2, s[2] + alpha * (v[1] - s[2] - s[3])]
                || s[4:] || [s[3] + gamma * (v[1] - s[2] - s[3])],
            [0, first_level] || [v - first_level FOR v IN ys[:24]]) AS state
    FROM (
        SELECT *, list_avg(ys[:24]) AS first_level,
            unnest([0.05, 0.05, 0.2, 0.2, 0.5, 0.5]::DOUBLE[]) AS alpha,
            unnest([0.05, 0.2, 0.05, 0.2, 0.05, 0.2]::DOUBLE[]) AS gamma
        FROM series
    )
), ets AS (
    SELECT item_id, fold, step, state[2] + state[3 + (step - 1) % 24] AS mean,
        sqrt(state[1] / (n - 24))
            * sqrt(1 + alpha ** 2 * (step - 1) + gamma * ((step - 1) // 24) * (2 * alpha + gamma)) AS sigma,
        alpha, gamma
    FROM (
        FROM smoothed
        QUALIFY row_number() OVER (PARTITION BY item_id, fold ORDER BY round(state[1], 9), alpha, gamma) = 1
    ) JOIN steps USING (item_id, fold)
), cycles AS (
    SELECT item_id, fold, hour(time) AS hour_of_day, avg(y) AS hour_mean FROM hours GROUP BY ALL
), levels AS (
    SELECT item_id, fold, regr_slope(y - hour_mean, t) AS slope,
        list_reduce(list([y - hour_mean, 0] ORDER BY t),
            lambda s, z: [s[1] + 0.2 * (z[1] - s[1]), s[2] + (z[1] - s[1]) ** 2]) AS state
    FROM (SELECT *, hour(time) AS hour_of_day FROM hours) JOIN cycles USING (item_id, fold, hour_of_day)
    GROUP BY item_id, fold HAVING count(*) >= 48
), theta AS (
    SELECT item_id, fold, step, state[1] + slope / 2 * (step - 1 + (1 - 0.8 ** n) / 0.2) + hour_mean AS mean,
        sqrt(state[2] / (n - 1)) * sqrt(1 + 0.04 * (step - 1)) AS sigma
    FROM (SELECT *, (hour(origin) + step) % 24 AS hour_of_day FROM steps)
    JOIN levels USING (item_id, fold) JOIN cycles USING (item_id, fold, hour_of_day)
), scales AS (
    SELECT item_id, fold, avg(y) AS my, avg(g) AS mg, avg(w) AS mw, avg(a) AS ma,
        CASE WHEN min(g) < max(g) THEN stddev_pop(g) END AS sg,
        CASE WHEN min(w) < max(w) THEN stddev_pop(w) END AS sw,
        CASE WHEN min(a) < max(a) THEN stddev_pop(a) END AS sa
    FROM hours GROUP BY item_id, fold HAVING count(*) >= 48
), correlations AS (
    SELECT item_id, fold, 1 + 1e-9 AS d, avg(zg * zw) AS gw, avg(zg * za) AS ga, avg(zw * za) AS wa,
        avg(zg * (y - my)) AS gy, avg(zw * (y - my)) AS wy, avg(za * (y - my)) AS ay
    FROM (
        SELECT *, coalesce((g - mg) / sg, 0) AS zg, coalesce((w - mw) / sw, 0) AS zw, coalesce((a - ma) / sa, 0) AS za
        FROM hours JOIN scales USING (item_id, fold)
    ) GROUP BY item_id, fold
), solved AS (
    SELECT item_id, fold, my, mg, mw, ma,
        d * (d * d - wa * wa) - gw * (gw * d - wa * ga) + ga * (gw * wa - d * ga) AS det,
        coalesce((gy * (d * d - wa * wa) + wy * (ga * wa - gw * d) + ay * (gw * wa - ga * d)) / det / sg, 0) AS cg,
        coalesce((gy * (ga * wa - gw * d) + wy * (d * d - ga * ga) + ay * (gw * ga - wa * d)) / det / sw, 0) AS cw,
        coalesce((gy * (gw * wa - ga * d) + wy * (gw * ga - wa * d) + ay * (d * d - gw * gw)) / det / sa, 0) AS ca,
        my - coalesce(cg * mg, 0) - coalesce(cw * mw, 0) - coalesce(ca * ma, 0) AS intercept
    FROM correlations JOIN scales USING (item_id, fold)
), residuals AS (
    SELECT item_id, fold, time, t, y - ({FITTED}) AS r
    FROM hours JOIN solved USING (item_id, fold)
), fits AS (
    FROM solved JOIN (SELECT item_id, fold, count(*) AS n_hours, sqrt(avg(r * r)) AS rmse FROM residuals GROUP BY ALL)
        USING (item_id, fold)
), regression AS (
    SELECT item_id, fold, step, {FITTED} AS mean, rmse AS sigma
    FROM ahead JOIN fits USING (item_id, fold)
), lagged AS (
    SELECT *, lag(r, 1) OVER along AS r1, lag(r, 24) OVER along AS r24
    FROM residuals WINDOW along AS (PARTITION BY item_id, fold ORDER BY t) QUALIFY t > 24
), lag_weights AS (
    SELECT item_id, fold,
        (s1 * s22 - s2 * s12) / (s11 * s22 - s12 * s12) AS free_1,
        (s2 * s11 - s1 * s12) / (s11 * s22 - s12 * s12) AS free_24,
        free_1 / greatest(1, abs(free_1) + abs(free_24)) AS b1, free_24 / greatest(1, abs(free_1) + abs(free_24)) AS b24
    FROM (
        SELECT item_id, fold, sum(r1 * r1) + 1e-9 AS s11, sum(r24 * r24) + 1e-9 AS s22, sum(r1 * r24) AS s12,
            sum(r * r1) AS s1, sum(r * r24) AS s2
        FROM lagged GROUP BY ALL
    )
), rolled AS (
    SELECT item_id, fold, s,
        list_reduce(ticks, lambda p, tick: p || [b1 * p[-1] + b24 * p[-24]], recent)[25:] AS future,
        list_reduce(ticks, lambda p, tick: p || [b1 * p[-1] + b24 * coalesce(p[-24], 0)], [1::DOUBLE]) AS response
    FROM (
        SELECT item_id, fold, b1, b24, sqrt(avg((r - b1 * r1 - b24 * r24) ** 2)) AS s,
            list(r ORDER BY t)[-24:] AS recent, [[tick::DOUBLE] FOR tick IN range(168)] AS ticks
        FROM lagged JOIN lag_weights USING (item_id, fold) GROUP BY item_id, fold, b1, b24
    )
), fed_back AS (
    SELECT item_id, fold, step, mean + future[step] AS mean,
        s * sqrt(list_sum([p * p FOR p IN response[:step]])) AS sigma
    FROM regression JOIN rolled USING (item_id, fold)
), too_short AS (
    SELECT item_id, fold, step, ys[-1] AS mean, 0::DOUBLE AS sigma,
        unnest(['seasonal_naive', 'ets', 'theta'] || IF(w IS NULL, [], ['regression', 'recursive'])) AS model_name
    FROM all_series JOIN steps USING (item_id, fold, n) LEFT JOIN ahead USING (item_id, fold, step) WHERE n < 48
), points AS (
    SELECT *, origin + to_hours(step) AS time
    FROM (
        SELECT *, 'seasonal_naive' AS model_name FROM naive
        UNION ALL BY NAME SELECT *, 'ets' AS model_name FROM ets
        UNION ALL BY NAME SELECT *, 'theta' AS model_name FROM theta
        UNION ALL BY NAME SELECT *, 'regression' AS model_name FROM regression
        UNION ALL BY NAME SELECT *, 'recursive' AS model_name FROM fed_back
        UNION ALL BY NAME SELECT * FROM too_short
    ) JOIN steps USING (item_id, fold, step)
)
"""

_COVARIATE_ALIASES = "volume_green AS g, weekend::INT AS w, air_temperature AS a"

WHOLE_SERIES = f"""
WITH past AS (SELECT item_id, 0 AS fold, time, emissionfactor AS y, observed, {_COVARIATE_ALIASES} FROM ({FILL_MISSING})),
ahead AS (SELECT item_id, 0 AS fold, step, {_COVARIATE_ALIASES} FROM ({FUTURE_COVARIATES})),
{MODELS}
"""

_POINT_FORECAST_COLUMNS = "item_id, time, step, mean, sigma"

FORECAST_SEASONAL_NAIVE = f"{WHOLE_SERIES} SELECT {_POINT_FORECAST_COLUMNS} FROM points WHERE model_name = 'seasonal_naive'"
FORECAST_ETS = f"{WHOLE_SERIES} SELECT {_POINT_FORECAST_COLUMNS}, alpha, gamma FROM points WHERE model_name = 'ets'"
FORECAST_THETA = f"{WHOLE_SERIES} SELECT {_POINT_FORECAST_COLUMNS} FROM points WHERE model_name = 'theta'"
FORECAST_REGRESSION = f"{WHOLE_SERIES} SELECT {_POINT_FORECAST_COLUMNS} FROM points WHERE model_name = 'regression'"
FORECAST_RECURSIVE = f"{WHOLE_SERIES} SELECT {_POINT_FORECAST_COLUMNS} FROM points WHERE model_name = 'recursive'"

QUANTILE_BANDS = f"{WHOLE_SERIES} SELECT item_id, model_name, time, mean, {NORMAL_DECILES} FROM points"

FIT_COVARIATE_REGRESSION = f"""{WHOLE_SERIES}
SELECT item_id, n_hours, intercept, cg AS coef_green, cw AS coef_weekend, ca AS coef_temperature, rmse FROM fits
"""

_LOAD_ENDS = ("2024-04-06", "2024-04-07", "infinity")

UPDATE_MODEL_DAILY = " UNION ALL ".join(
    f"""(
    WITH series_hours AS (FROM main.series_hours WHERE hour_start < TIMESTAMP '{end}')
    SELECT {load_no} AS load_no, item_id, last_hour AS last_time, fit.* EXCLUDE (item_id)
    FROM ({FIT_COVARIATE_REGRESSION}) fit JOIN ({SERIES_SPANS}) USING (item_id))"""
    for load_no, end in enumerate(_LOAD_ENDS, 1)
)

FORECAST_DATE_LABEL = f"""
SELECT item_id, min(time)::DATE AS forecast_date, min(time) AS first_time, max(time) AS last_time
FROM ({FORECAST_SEASONAL_NAIVE}) GROUP BY item_id
"""

EXPLAIN_FORECAST = f"""{WHOLE_SERIES}
SELECT item_id, time::DATE AS forecast_day, count(*)::INT AS n_hours, avg(my) AS baseline,
    coalesce(avg(cg * (g - mg)), 0) AS green_effect, avg(cw * (w - mw)) AS weekend_effect,
    coalesce(avg(ca * (a - ma)), 0) AS temperature_effect, avg(mean) AS day_mean
FROM points JOIN ahead USING (item_id, fold, step) JOIN solved USING (item_id, fold)
WHERE model_name = 'regression' GROUP BY ALL
"""

CLEANEST_FORECAST_WINDOW = f"""
WITH candidates AS (
    SELECT item_id, time::DATE AS forecast_day, time AS window_start,
        (mean + lead(mean, 1) OVER along + lead(mean, 2) OVER along) / 3 AS window_mean,
        avg(mean) OVER whole_day AS day_mean, (count(*) OVER whole_day)::INT AS n_hours
    FROM ({FORECAST_REGRESSION})
    WINDOW whole_day AS (PARTITION BY item_id, time::DATE), along AS (PARTITION BY item_id, time::DATE ORDER BY time)
), lowest AS (
    FROM candidates QUALIFY window_mean <= min(window_mean) OVER (PARTITION BY item_id, forecast_day) + 1e-9
)
FROM lowest QUALIFY window_start = min(window_start) OVER (PARTITION BY item_id, forecast_day)
"""

FORECAST_EMPIRICAL = f"""
WITH samples AS (
    SELECT item_id, hour(time) AS hour_of_day, count(*)::INT AS n_values, avg(emissionfactor) AS mean,
        {", ".join(f"quantile_cont(emissionfactor, {p / 100}) AS q{p}" for p in PERCENTS)}
    FROM ({MEASURED_HOURS}) JOIN ({SERIES_SPANS}) USING (item_id)
    WHERE time > last_hour - INTERVAL 672 HOUR AND emissionfactor IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT item_id, last_hour + to_hours(step) AS time, step, hour(time) AS hour_of_day
    FROM (SELECT *, unnest(range(1, 169))::INT AS step FROM ({SERIES_SPANS}))
)
SELECT * EXCLUDE (hour_of_day) FROM steps JOIN samples USING (item_id, hour_of_day)
"""
