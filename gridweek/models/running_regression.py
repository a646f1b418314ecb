"""Incremental version of ``regression.fit``, updated from each batch's rows and a small stored state.

A series' state holds the count, means and centred cross-product sums of its gap-filled hours, plus its last timestamp
and values. These moments merge exactly (Chan, Golub and LeVeque, 1979): the stored state enters an update as a single
weighted point with its own scatter matrix. Each input row is also a point, weighted by the number of hours it
forward-fills, so gaps are never materialised. Values are offsets from their column's first non-null value. Leading
nulls therefore count as zeros, which remain correct when that first value arrives and backfills them.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, last, lead, when

from gridweek.functions.arrays import typed_array, dot, solve_linear_system
from gridweek.functions.clock import add_hours, to_epoch_hour, cumulative_weekend_hours
from gridweek.functions.columns import to_aliased_columns, struct_expr
from gridweek.models import regression
from gridweek.operators.panel import task_columns
from gridweek.operators.sizing import repartition_by_row_count
from gridweek.settings import MIN_HISTORY, WEEK_AHEAD, WEEKEND, ForecastSpec
from gridweek.storage.model_store import ModelStore
from gridweek.storage.reports import Reports

_KIND = "regression"


class IncrementalRegression:
    """An incrementally updated regression. Each stored version holds its ``parameters`` and ``state`` tables."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: ForecastSpec = WEEK_AHEAD
    ):
        self._store = ModelStore(spark, folder)
        self._spec = spec
        self._variables = (*spec.internal.known_covariates, "target")
        self._delivered = [name for name in self._variables if name != WEEKEND]
        self._pairs = list(combinations_with_replacement(self._variables, 2))

    def parameters(self) -> DataFrame:
        """Return the equivalent of ``regression.fit`` on all hours processed so far, with each series' ``last_time``."""
        return self._store.load_table(_KIND, self._spec)

    def update(
        self, hours: DataFrame, reports: Reports, history: DataFrame | None = None
    ) -> DataFrame:
        """Merge a batch with one row per ``item_id`` and ``time``, save a new version, and return its parameters.

        Only rows after a series' last processed hour are applied, so a batch can safely be replayed, or retried after
        an interruption, which leaves the stored version unchanged. Late rows are reported in ``hours_already_counted``.

        If the ``history`` of earlier batches is given, late rows are applied as corrections. A correction also changes
        the gap that it fills, which cannot be derived from the moments, so its series is recomputed in full. The other
        series continue from their state, and a batch without late rows does not read the history at all.
        """
        rows = self._task_rows(hours)
        state = self._stored_state(
            hours.sparkSession, hours.schema["item_id"].dataType.simpleString()
        )
        watermarks = state.select("item_id", col("time").alias("last_time"))
        late_rows = rows.join(watermarks, "item_id").where("time <= last_time")
        reports.write(
            hours_already_counted=late_rows.selectExpr(
                "item_id", "time", "'not after the last hour' AS reason"
            )
        )
        if history is not None and not reports["hours_already_counted"].isEmpty():
            corrected_series = watermarks.join(
                reports["hours_already_counted"], "item_id", "left_semi"
            )
            history_rows = (
                self._task_rows(history)
                .join(corrected_series, "item_id")
                .where("time <= last_time")
                .drop("last_time")
            )
            rows = rows.unionByName(
                history_rows.join(rows, ["item_id", "time"], "left_anti")
            )
            state = state.join(corrected_series, "item_id", "left_anti")
        with self._store.saving(_KIND, self._spec) as version:
            version.write_table("state", self._merged(self._points(state, rows)))
            version.write_table("parameters", self._solved(version.read_table("state")))
        return version.read_table("parameters")

    def _task_rows(self, hours: DataFrame) -> DataFrame:
        return hours.select(
            "item_id",
            "time",
            *(task_columns(self._spec)[name] for name in self._delivered),
        )

    def _stored_state(self, spark: SparkSession, id_type: str) -> DataFrame:
        if self._store.exists():
            return self._store.load_table(_KIND, self._spec, "state")
        double_columns = (
            *self._delivered,
            *(f"first_{name}" for name in self._delivered),
            *self._moments(),
        )
        base_columns = (
            f"CAST(NULL AS {id_type}) AS item_id",
            "CAST(NULL AS timestamp_ntz) AS time",
            "id AS n_hours",
        )
        return spark.range(0).selectExpr(
            *base_columns, *(f"0D AS {name}" for name in double_columns)
        )

    def _moments(self) -> list[str]:
        return [
            *(f"mean_{name}" for name in self._variables),
            *(_scatter_column_name(*pair) for pair in self._pairs),
        ]

    def _points(self, state: DataFrame, rows: DataFrame) -> DataFrame:
        """Build each series' weighted points: its stored moments, plus a weekday and a weekend point per filled interval."""
        time_window = Window.partitionBy("item_id").orderBy("time")
        full_window = time_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_state_row = col("n_hours").isNotNull()
        combined = state.unionByName(rows, allowMissingColumns=True)
        combined = repartition_by_row_count(
            combined, combined.count(), ["item_id"], weight=4
        )
        combined = combined.withColumn(
            "counted_until", F.max(when(is_state_row, col("time"))).over(full_window)
        )
        combined = combined.where(
            is_state_row | expr("counted_until IS NULL OR time > counted_until")
        )

        start = to_epoch_hour("time") + is_state_row.cast("int")
        end = to_epoch_hour(
            coalesce(lead("time").over(time_window), add_hours("time", 1))
        )
        first_values = {
            f"first_{name}": first(
                coalesce(f"first_{name}", name), ignorenulls=True
            ).over(full_window)
            for name in self._delivered
        }
        forward_filled = {
            name: last(name, ignorenulls=True).over(time_window)
            for name in self._delivered
        }
        intervals = combined.withColumns(
            {**first_values, **forward_filled, "start": start, "end": end}
        )
        intervals = intervals.withColumn(
            "in_weekend",
            cumulative_weekend_hours("end") - cumulative_weekend_hours("start"),
        )

        def point_expr(weight: str, weekend: str) -> str:
            values = {
                name: f"coalesce({name} - first_{name}, 0)" for name in self._delivered
            } | {WEEKEND: weekend}
            moments = [
                *(values[name] for name in self._variables),
                *["0D"] * len(self._pairs),
            ]
            return struct_expr(
                weight=f"bigint({weight})", **dict(zip(self._moments(), moments))
            )

        state_point = struct_expr(
            weight="n_hours", **{name: name for name in self._moments()}
        )
        points = f"inline(array({state_point}, {point_expr('end - start - in_weekend', '0D')}, {point_expr('in_weekend', '1D')}))"
        return intervals.selectExpr(
            "item_id", "time", *forward_filled, *first_values, points
        ).where("weight > 0")

    def _merged(self, points: DataFrame) -> DataFrame:
        """Aggregate the points into the new state, computing the means first to avoid catastrophic cancellation."""
        weighted_mean = "sum(weight * mean_{}) OVER (PARTITION BY item_id) / sum(weight) OVER (PARTITION BY item_id)".format
        means = {f"centre_{name}": weighted_mean(name) for name in self._variables}
        between_scatter = (
            "weight * (mean_{0} - centre_{0}) * (mean_{1} - centre_{1})".format
        )
        aggregates = to_aliased_columns(
            time="max(time)",
            n_hours="sum(weight)",
            **{name: f"max_by({name}, time)" for name in self._delivered},
            **{f"first_{name}": f"max(first_{name})" for name in self._delivered},
            **{f"mean_{name}": f"max(centre_{name})" for name in self._variables},
            **{
                _scatter_column_name(
                    *pair
                ): f"sum({_scatter_column_name(*pair)} + {between_scatter(*pair)})"
                for pair in self._pairs
            },
        )
        return (
            points.select("*", *to_aliased_columns(**means))
            .groupBy("item_id")
            .agg(*aggregates)
        )

    def _solved(self, state: DataFrame) -> DataFrame:
        *covariates, _ = self._variables
        scatter = {
            pair[::step]: _scatter_column_name(*pair)
            for pair in self._pairs
            for step in (1, -1)
        }
        regularised = scatter | {
            (name, name): f"{scatter[name, name]} * (1 + {regression.RIDGE})"
            for name in covariates
        }

        def matrix_expr(entries: dict, rows: list[str]) -> str:
            return typed_array(
                typed_array(
                    (entries[row, column] for column in self._variables), "DOUBLE"
                )
                for row in rows
            )

        coefficients = solve_linear_system(
            matrix_expr(regularised, covariates),
            typed_array(map(str, range(len(covariates))), "INT"),
        )
        # With -1 appended for the target, the dot product of the weights and a centred row is its negated residual.
        fitted = state.where(f"n_hours >= {MIN_HISTORY} AND first_target IS NOT NULL")
        fitted = fitted.selectExpr(
            "*", f"explode(array(concat({coefficients}, array(-1D)))) AS weights"
        )
        unshifted_means = {
            name: f"mean_{name} + coalesce(first_{name}, 0)" for name in self._delivered
        }
        means = typed_array(
            (unshifted_means.get(name, f"mean_{name}") for name in self._variables),
            "DOUBLE",
        )
        sse = dot(
            f"transform({matrix_expr(scatter, self._variables)}, row -> {dot('row', 'weights')})",
            "weights",
        )
        parameters = to_aliased_columns(
            intercept=f"-{dot(means, 'weights')}",
            **{
                name: f"weights[{index}]"
                for index, name in enumerate(regression.get_terms(self._spec))
            },
            rmse=f"sqrt(greatest({sse}, 0) / n_hours)",
        )
        return fitted.select(
            "item_id", col("time").alias("last_time"), "n_hours", *parameters
        )


def _scatter_column_name(left: str, right: str) -> str:
    return f"scatter_{left}_{right}"
