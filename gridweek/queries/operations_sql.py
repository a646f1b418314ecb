"""DuckDB SQL reference implementations of the bundle summaries in ``operations``, which are model-independent."""

from gridweek.queries.feeds_sql import DAILY_INPUTS, RUN_READINESS

_INPUT_DATASETS = f"""
SELECT run_date AS forecast_date, dataset, item_id, count(*) AS n_rows,
    min(time) AS first_time, max(time) AS last_time, sum(volume_green) AS green_sum
FROM ({DAILY_INPUTS}) GROUP BY ALL
"""

_PREDICTION_SUMMARY_COLUMNS = "run_date, 'prediction', item_id, 168, run_date::TIMESTAMP, run_date + INTERVAL 167 HOUR, NULL"

BACKFILL_DAILY_RUNS = f"{_INPUT_DATASETS} UNION ALL SELECT {_PREDICTION_SUMMARY_COLUMNS} FROM ({RUN_READINESS}) WHERE ready"

WRITE_FORECAST_BUNDLE = f"""
FROM ({_INPUT_DATASETS} UNION ALL SELECT {_PREDICTION_SUMMARY_COLUMNS} FROM ({RUN_READINESS}) WHERE factor_hours > 0)
WHERE forecast_date = DATE '2025-01-21'
"""
