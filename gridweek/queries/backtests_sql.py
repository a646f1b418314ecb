"""DuckDB SQL reference implementations of the ``backtests`` queries that have a uniquely defined result."""

from gridweek.queries.forecasts_sql import (
    FITTED,
    FORECAST_REGRESSION,
    MODELS,
    NORMAL_DECILES,
    PERCENTS,
    QUANTILE_BANDS,
)
from gridweek.queries.series_sql import MEASURED_HOURS, SERIES_SPANS, filled

_DECILES = ", ".join(f"q{p}" for p in PERCENTS)
_PINBALL_LOSS = " + ".join(
    f"greatest({p / 100} * (actual - q{p}), ({p / 100} - 1) * (actual - q{p}))"
    for p in PERCENTS
)
_WQL = f"2 * sum({_PINBALL_LOSS}) / nullif(sum(abs(actual)), 0) / 9"
_WEEKEND = "(isodow(time) >= 6)::INT"


def _backtest_ctes(
    folds: int = 1,
    g: str = "volume_green",
    w: str = _WEEKEND,
    a: str = "air_temperature",
) -> str:
    """Build CTEs that backtest ``MODELS`` on each series' last ``folds`` weeks, ending in ``forecasts`` with actuals."""
    forward_fill_suffix = (
        "IGNORE NULLS) OVER (PARTITION BY item_id, fold ORDER BY time)"
    )
    return f"""
    WITH cuts AS (
        SELECT *, last_hour - to_hours(168 * fold) AS cut
        FROM (SELECT *, unnest(generate_series(1, {folds}))::INT AS fold FROM ({SERIES_SPANS}))
    ), grid AS (
        SELECT item_id, fold, time, datediff('hour', cut, time)::INT AS step, emissionfactor AS actual,
            {g} AS g0, {w} AS w0, {a} AS a0
        FROM (SELECT *, unnest(generate_series(first_hour, cut + INTERVAL 168 HOUR, INTERVAL 1 HOUR)) AS time FROM cuts)
        LEFT JOIN ({MEASURED_HOURS}) USING (item_id, time)
    ), past AS (
        SELECT item_id, fold, time, {filled("actual", "item_id, fold")} AS y, {filled("g0", "item_id, fold")} AS g,
            {filled("w0", "item_id, fold")} AS w, {filled("a0", "item_id, fold")} AS a
        FROM grid WHERE step <= 0 QUALIFY count(*) OVER (PARTITION BY item_id, fold) >= 48
    ), ahead AS (
        SELECT item_id, fold, step, actual,
            last_value(g0 {forward_fill_suffix} AS g, last_value(w0 {forward_fill_suffix} AS w, last_value(a0 {forward_fill_suffix} AS a
        FROM grid QUALIFY step > 0
    ), {MODELS}, forecasts AS (
        SELECT *, {NORMAL_DECILES} FROM points JOIN ahead USING (item_id, fold, step)
    )"""


_SERIES_SCORES = f"""
SELECT item_id, fold, model_name, min(time) AS window_start, count(actual) AS n_scored,
    avg(abs(actual - mean)) AS mae, sqrt(avg((actual - mean) ** 2)) AS rmse,
    mae / nullif(any_value(naive_error), 0) AS mase, {_WQL} AS wql
FROM forecasts JOIN (
    SELECT item_id, fold, list_avg([abs(pair[1] - pair[2]) FOR pair IN list_zip(ys[25:], ys[:-25])]) AS naive_error
    FROM series
) USING (item_id, fold)
GROUP BY item_id, fold, model_name
"""

BACKTEST_FORECASTS = f"{_backtest_ctes()} SELECT item_id, model_name, time, step, actual, mean, {_DECILES} FROM forecasts"

BACKTEST_SCORES = (
    f"SELECT * EXCLUDE (fold, window_start) FROM ({_backtest_ctes()} {_SERIES_SCORES})"
)

ROLLING_ORIGIN_BACKTEST = f"{_backtest_ctes(folds=4)} {_SERIES_SCORES}"

_SCORED_FORECASTS = f"FROM ({BACKTEST_FORECASTS}) WHERE actual IS NOT NULL"

ERROR_BY_LEAD = f"""
SELECT model_name, (step + 23) // 24 AS lead_day, count(*) AS n_scored, avg(mean - actual) AS bias,
    avg(abs(mean - actual)) AS mae, sqrt(avg((mean - actual) ** 2)) AS rmse,
    avg((actual BETWEEN q10 - 1e-9 AND q90 + 1e-9)::INT) AS coverage_80, avg(q90 - q10) AS band_width
FROM ({_SCORED_FORECASTS}) GROUP BY ALL
"""

SELECT_MODELS = f"""
SELECT *, (row_number() OVER (ORDER BY round(wql, 9) NULLS LAST, model_name))::INT AS model_rank
FROM (
    SELECT model_name, count(DISTINCT item_id) AS n_series, count(*) AS n_scored, avg(abs(actual - mean)) AS mae,
        {_WQL} AS wql
    FROM ({_SCORED_FORECASTS}) WHERE model_name <> 'theta' GROUP BY model_name
)
"""


def _greedy_selection_ctes(round_no: int) -> str:
    """Build CTEs that pick the best model to add to the running decile sum ``sum_<round_no - 1>`` and update it."""
    residual = f"(actual - (total + value) / {round_no})"
    return f"""
    pick_{round_no} AS (
        SELECT {round_no} AS round_no, model_name,
            2 * sum(greatest(p * {residual}, (p - 1) * {residual})) / sum(abs(actual)) AS wql
        FROM deciles JOIN sum_{round_no - 1} USING (item_id, time, p)
        GROUP BY model_name HAVING sum(abs(actual)) > 0 ORDER BY round(wql, 9), model_name LIMIT 1
    ), sum_{round_no} AS MATERIALIZED (
        SELECT item_id, time, p, total + value AS total
        FROM deciles JOIN pick_{round_no} USING (model_name) JOIN sum_{round_no - 1} USING (item_id, time, p)
    )"""


ENSEMBLE_WEIGHTS = f"""
WITH deciles AS MATERIALIZED (
    SELECT item_id, time, model_name, actual, unnest(range(1, 10)) / 10 AS p, unnest([{_DECILES}]) AS value
    FROM ({_SCORED_FORECASTS})
), sum_0 AS (
    SELECT DISTINCT item_id, time, p, 0::DOUBLE AS total FROM deciles
), {", ".join(_greedy_selection_ctes(round_no) for round_no in range(1, 11))}
SELECT *, count(*) OVER (PARTITION BY model_name) / 10 AS weight
FROM ({" UNION ALL ".join(f"FROM pick_{round_no}" for round_no in range(1, 11))})
"""

WEIGHTED_ENSEMBLE = f"""
SELECT item_id, time, sum(weight * mean) AS mean, {", ".join(f"sum(weight * q{p}) AS q{p}" for p in PERCENTS)}
FROM ({QUANTILE_BANDS}) LEFT JOIN (SELECT DISTINCT model_name, weight FROM ({ENSEMBLE_WEIGHTS})) USING (model_name)
GROUP BY item_id, time HAVING count(*) = 5 AND count(weight) > 0
"""

CALIBRATE_BANDS = f"""
WITH offsets AS (
    SELECT item_id, count(*)::INT AS n_errors,
        {", ".join(f"quantile_cont(actual - mean, {p / 100}) AS e{p}" for p in PERCENTS)}
    FROM ({_SCORED_FORECASTS}) WHERE model_name = 'regression' GROUP BY item_id
)
SELECT item_id, time, n_errors, mean, {", ".join(f"mean + e{p} AS q{p}" for p in PERCENTS)}
FROM ({FORECAST_REGRESSION}) JOIN offsets USING (item_id)
"""


def _covariate_set_query(label: str, g: str = "0", w: str = "0", a: str = "0") -> str:
    return f"""({_backtest_ctes(g=g, w=w, a=a)}
    SELECT item_id, '{label}' AS covariate_set, count(actual) AS n_scored, avg(abs(actual - mean)) AS mae,
        any_value(sigma) AS fit_rmse
    FROM regression JOIN ahead USING (item_id, fold, step) GROUP BY item_id)"""


COMPARE_COVARIATE_SETS = " UNION ALL ".join(
    [
        _covariate_set_query("none"),
        _covariate_set_query(
            "components", "volume_sun", "volume_land_wind", "volume_sea_wind"
        ),
        _covariate_set_query("green", "volume_green"),
        _covariate_set_query("green_weekend", "volume_green", _WEEKEND),
        _covariate_set_query("full", "volume_green", _WEEKEND, "air_temperature"),
    ]
)

RETRAIN_AND_PROMOTE = f"""{_backtest_ctes(folds=2)}, versions AS (
    SELECT item_id, 3 - solved.fold AS model_version, intercept, cg, cw, ca,
        avg(abs({FITTED} - actual)) AS mae
    FROM solved JOIN (FROM ahead WHERE fold = 1) USING (item_id) GROUP BY ALL
), decisions AS (
    SELECT item_id, max(mae) FILTER (model_version = 1) AS old_mae, max(mae) FILTER (model_version = 2) AS new_mae,
        CASE WHEN count(*) = 1 THEN 'inserted' WHEN old_mae - new_mae > 1e-9 THEN 'promoted' ELSE 'kept' END AS outcome
    FROM versions GROUP BY item_id
)
SELECT item_id, outcome, model_version, old_mae, new_mae, intercept,
    cg AS coef_green, cw AS coef_weekend, ca AS coef_temperature
FROM decisions JOIN versions USING (item_id) WHERE model_version = IF(outcome = 'kept', 1, 2)
"""
