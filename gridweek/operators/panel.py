"""Gap-filled hourly series, each split at a forecast origin into a training history and a forecast horizon.

Each series is packed into one row of arrays. Its hours are deduplicated first and long gaps are compressed,
so each array holds at most 8,784 values (70 kB) per year with data. Packing takes one shuffle; filling,
fitting and forecasting need no further shuffle, sort or join.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from gridweek.functions.arrays import let, mean
from gridweek.functions.clock import HOURS_PER_WEEK, SATURDAY, add_hours, to_epoch_hour
from gridweek.functions.columns import quoted_col, to_aliased_columns, struct_expr
from gridweek.operators import long_gaps
from gridweek.settings import MIN_HISTORY, SEASONAL_PERIOD, WEEK_AHEAD, ForecastSpec
from gridweek.storage.workspace import stage

# SQL expressions for the calendar features of the hour at index ``t``.
HOUR_OF_DAY = f"(week_hour + t) % {SEASONAL_PERIOD}"
DAY_OF_WEEK = f"int((week_hour + t) % {HOURS_PER_WEEK} DIV {SEASONAL_PERIOD})"

# History indexes grouped into 24 arrays by ``t % 24``. Look up values with ``get``, since some
# indexes are out of bounds for a series shorter than a day.
PAST_BY_HOUR = f"transform(sequence(0, {SEASONAL_PERIOD - 1}), t -> sequence(t, greatest(t, n_hours - 1), {SEASONAL_PERIOD}))"
# History indexes at which the target was observed rather than imputed.
OBSERVED_HOURS = "filter(sequence(0, n_hours - 1), t -> actual[t] IS NOT NULL)"


@dataclass(frozen=True)
class Panel:
    """One row per series, identified by ``keys``. Arrays are indexed from the first hour of the series.

    ``origin``           the last hour of the history
    ``n_hours``          the compressed history length; see ``long_gaps`` for related columns
    ``week_hour``        the hour of the week at which the series starts
    ``target``           the forward-filled target, for the history only
    ``last_value``       the last element of ``target``; null if the history has no target values
    known covariates     forward-filled over the history and the horizon; includes ``weekend`` as 0 or 1
    past covariates      forward-filled within the history and lagged by one horizon, so they also cover the horizon
    ``actual``           the unfilled target for the history and the horizon; models never read the horizon values
    ``uncovered``        the horizon steps with no input row
    ``covered``          true if ``uncovered`` is empty

    Covariate columns use the names in ``spec.internal``.
    """

    rows: DataFrame
    keys: tuple[str, ...] = ("item_id",)
    spec: ForecastSpec = WEEK_AHEAD

    def where(self, condition: Column | str) -> "Panel":
        return replace(self, rows=self.rows.where(condition))

    def with_target(self) -> "Panel":
        """Filter to series with at least one non-null target value in their history."""
        return self.where("last_value IS NOT NULL")

    def fittable(self) -> "Panel":
        """Filter to series with a target and enough history to fit a model."""
        return self.where(f"last_value IS NOT NULL AND n_hours >= {MIN_HISTORY}")

    def staged(self, label: str) -> "Panel":
        """Materialize the panel for reuse."""
        return replace(self, rows=stage(self.rows, label))

    def has(self, column: str) -> bool:
        return column in self.rows.columns

    def add(self, **exprs: str) -> "Panel":
        """Add columns from SQL expressions, each evaluated exactly once per series.

        Uses a generator instead of a projection, because the optimizer would inline a projected column
        into any lambda that references it and re-evaluate it for every hour.
        """
        return replace(
            self,
            rows=self.rows.selectExpr(
                "*", f"inline_outer(array({struct_expr(**exprs)}))"
            ),
        )

    def add_column(self, name: str, column: Column) -> "Panel":
        return replace(self, rows=self.rows.withColumn(name, column))

    def joined(self, per_series_df: DataFrame) -> "Panel":
        """Left join a DataFrame with one row per ``item_id``. Its columns are null for unmatched series."""
        return replace(self, rows=self.rows.join(per_series_df, "item_id", "left"))

    def each_horizon_hour(self, expr: str) -> str:
        """Return SQL for an array of ``expr`` evaluated at each horizon hour, with ``t`` and ``step`` in scope."""
        n_steps = self.spec.horizon
        return f"zip_with(sequence(n_hours, n_hours + {n_steps - 1}), sequence(1, {n_steps}), (t, step) -> {expr})"

    def horizon(self, *carried: str, **exprs: str) -> DataFrame:
        """Return one row per horizon hour with the keys, ``time``, ``step``, the ``carried`` columns and ``exprs``.

        Expressions may reference the hour's index ``t`` and its ``step``, which is 0 at the origin.
        """
        inline_expr = (
            f"inline({self.each_horizon_hour(struct_expr(step='step', **exprs))})"
        )
        return self._timed(
            self.rows.selectExpr(*self.keys, "origin", *carried, inline_expr),
            *carried,
            *exprs,
        )

    def past(self, *carried: str, **exprs: str) -> DataFrame:
        """Like ``horizon``, but return one row per history hour. Compressed gaps are expanded row by row."""
        step_struct = struct_expr(
            first_step=f"{long_gaps.CLOCK} - span + 1", more=long_gaps.MORE, **exprs
        )
        inline_expr = (
            f"inline(transform(sequence(1 - n_hours, 0), (step, t) -> {step_struct}))"
        )
        repeated_steps = f"sequence(first_step, first_step + {HOURS_PER_WEEK} * more, {HOURS_PER_WEEK})"
        hourly_df = self.rows.selectExpr(*self.keys, "origin", *carried, inline_expr)
        return self._timed(
            hourly_df.selectExpr("*", f"explode_outer({repeated_steps}) AS step"),
            *carried,
            *exprs,
        )

    def _timed(self, hourly_df: DataFrame, *columns: str) -> DataFrame:
        return hourly_df.select(
            *self.keys, add_hours("origin", "step").alias("time"), "step", *columns
        )


@dataclass(frozen=True)
class PackedSeries:
    """One row per series with its ``origin`` and sorted ``delivered`` records. Can be reused to build multiple panels."""

    rows: DataFrame
    keys: tuple[str, ...]
    spec: ForecastSpec

    @classmethod
    def of(
        cls,
        hourly_df: DataFrame,
        spec: ForecastSpec = WEEK_AHEAD,
        origin: Column | None = None,
        keys: Sequence[str] = ("item_id",),
        marks: Sequence[str] = (),
    ) -> Self:
        """Pack rows identified by ``keys`` and ``time``. ``origin`` is an aggregate that defaults to the latest hour."""
        value_cols = task_columns(spec).values()
        records = sort_array(
            collect_list(
                struct(to_epoch_hour("time").alias("hour"), *value_cols, *marks)
            )
        )
        origin = F.max("time") if origin is None else origin
        packed_df = (
            _by_series(hourly_df, keys)
            .groupBy(*keys)
            .agg(origin.alias("origin"), records.alias("delivered"))
        )
        return cls(packed_df, tuple(keys), spec)

    @classmethod
    def with_announced(
        cls,
        hourly_df: DataFrame,
        future_covariates_df: DataFrame,
        spec: ForecastSpec = WEEK_AHEAD,
    ) -> Self:
        """Pack the full history of each series, followed by its known future covariates."""
        value_cols = task_columns(spec)
        covariate_cols = (
            value_cols[name] for name in spec.internal.announced_covariates
        )
        history_df = hourly_df.select(
            "item_id", "time", *value_cols.values(), lit(True).alias("measured")
        )
        future_df = future_covariates_df.select(
            "item_id", "time", *covariate_cols, lit(False).alias("measured")
        )
        combined_df = history_df.unionByName(future_df, allowMissingColumns=True)
        packed = cls.of(
            combined_df,
            spec.internal,
            F.expr("max(IF(measured, time, NULL))"),
            marks=["measured"],
        )
        valid_records = F.filter(
            "delivered",
            lambda row: row["measured"] | (row["hour"] > to_epoch_hour("origin")),
        )
        return cls(
            packed.rows.where("origin IS NOT NULL").withColumn(
                "delivered", valid_records
            ),
            packed.keys,
            spec,
        )

    def staged(self) -> Self:
        return replace(self, rows=stage(self.rows, "series"))

    def whole(self) -> Panel:
        """Build a panel of all series with a non-empty history, each split at its origin."""
        return _fill_missing_hours(
            _compress_long_gaps(Panel(self.rows, self.keys, self.spec))
        )

    def earlier(self, hours: Column | int) -> Self:
        """Shift the origin of each series back by ``hours``."""
        return replace(
            self, rows=self.rows.withColumn("origin", add_hours("origin", -hours))
        )

    def last(self, hours: int) -> Self:
        """Truncate the history to its last ``hours``, forward-filling the first retained hour from earlier records."""
        _, *fields = self.rows.schema["delivered"].dataType.elementType.names
        fill_exprs = {
            name: f"try_element_at(array_compact(before.{name}), -1)" for name in fields
        }
        first_record = f"slice(array({struct_expr(hour='start', **fill_exprs)}), 1, least(size(before), 1))"
        retained_records = f"concat({first_record}, slice(delivered, size(before) + 1, size(delivered)))"
        panel = Panel(
            self.rows.withColumn("start", to_epoch_hour("origin") - hours + 1)
        )
        truncated_df = panel.add(
            kept=let(
                "before",
                "filter(delivered, entry -> entry.hour <= start)",
                retained_records,
            )
        ).rows
        return replace(
            self,
            rows=truncated_df.selectExpr(*self.keys, "origin", "kept AS delivered"),
        )

    def held_out(self) -> Panel:
        """Build a panel of fittable series, holding out the last horizon up to each origin."""
        return self.earlier(self.spec.horizon).whole().fittable()

    def rolling_folds(self, n_folds: int) -> Panel:
        """Build a ``held_out`` split for each of the last ``n_folds`` horizons, keyed by ``fold``."""
        folds_df = self.rows.selectExpr("*", f"explode(sequence(1, {n_folds})) AS fold")
        fold_series = replace(self, rows=folds_df, keys=(*self.keys, "fold"))
        return fold_series.earlier(self.spec.horizon * col("fold")).whole().fittable()


def build_panel_at_origin(
    hourly_df: DataFrame,
    origin: Column,
    keys: Sequence[str] = ("item_id",),
    spec: ForecastSpec = WEEK_AHEAD,
) -> Panel:
    """Build a panel from the first hour of each series to one horizon after ``origin``, a per-series aggregate."""
    return PackedSeries.of(hourly_df, spec, origin, keys).whole()


def whole(hourly_df: DataFrame, spec: ForecastSpec = WEEK_AHEAD) -> Panel:
    """Build a panel that uses all hours of each series as history."""
    return PackedSeries.of(hourly_df, spec).whole()


def build_forecast_panel(
    hourly_df: DataFrame,
    future_covariates_df: DataFrame,
    spec: ForecastSpec = WEEK_AHEAD,
) -> Panel:
    """Build a panel with the full history of each series and horizon covariates from ``future_covariates_df``."""
    return PackedSeries.with_announced(hourly_df, future_covariates_df, spec).whole()


def held_out(hourly_df: DataFrame, spec: ForecastSpec = WEEK_AHEAD) -> Panel:
    """Build a panel of fittable series, holding out the last horizon of each."""
    return PackedSeries.of(hourly_df, spec).held_out()


def get_last_filled_hours(
    hourly_df: DataFrame, spec: ForecastSpec = WEEK_AHEAD
) -> DataFrame:
    """Return the last hour of each series, forward-filled. Known covariates need no other history."""
    last_non_null_cols = (
        max_by(quoted_col(name), when(quoted_col(name).isNotNull(), col("time"))).alias(
            name
        )
        for name in (spec.target, *spec.delivered_covariates)
    )
    return hourly_df.groupBy("item_id").agg(
        F.max("time").alias("time"), *last_non_null_cols
    )


def task_columns(spec: ForecastSpec) -> dict[str, Column]:
    """Return the target and input covariates, cast to double and aliased to their internal names."""
    source_names, internal_names = (
        (task_spec.target, *task_spec.delivered_covariates)
        for task_spec in (spec, spec.internal)
    )
    return {
        name: quoted_col(column).cast("double").alias(name)
        for name, column in zip(internal_names, source_names)
    }


def known_covariates(spec: ForecastSpec = WEEK_AHEAD) -> dict[str, str]:
    """Return SQL expressions for an hour's known covariates, for use with ``Panel.past`` and ``Panel.horizon``."""
    return {
        **{name: f"{name}[t]" for name in spec.internal.announced_covariates},
        "weekend": "weekend[t] = 1",
    }


def uncovered_hours(panel: Panel) -> DataFrame:
    """Return the horizon hours that have no covariate row."""
    steps_df = panel.rows.select(
        *panel.keys, "origin", explode("uncovered").alias("step")
    )
    return steps_df.select(
        *panel.keys,
        add_hours("origin", "step").alias("time"),
        "step",
        lit("no covariate row").alias("reason"),
    )


def _by_series(hourly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition the raw rows by series, since map-side ``collect_list`` would not reduce the shuffle size.

    Model fitting costs more per byte than adaptive partition coalescing assumes, so use one partition
    per core unless the session is configured for large shuffles.
    """
    spark = hourly_df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    is_large_shuffle = (
        int(spark.conf.get("spark.sql.shuffle.partitions", str(n_cores))) > 2 * n_cores
    )
    return (
        hourly_df.repartition(*keys)
        if is_large_shuffle
        else hourly_df.repartition(n_cores, *keys)
    )


def _compress_long_gaps(panel: Panel) -> Panel:
    """Reindex the hours of each series to compress long gaps, dropping series with no history.

    For a contiguous series, ``unbroken_until`` is its last hour. Spark interprets lambdas element by element,
    so contiguous series skip both gap detection and the later hour-by-hour expansion.
    """
    contiguous_hours = (
        "sequence(delivered[0].hour, delivered[0].hour + size(delivered) - 1)"
    )
    gaps = long_gaps.find_gaps("delivered.hour", "origin_hour", panel.spec.horizon)
    panel_with_gaps = (
        panel.add_column("origin_hour", to_epoch_hour("origin"))
        .add(
            first_hour="delivered[0].hour",
            span="origin_hour - delivered[0].hour + 1",
            unbroken_until=f"IF(delivered.hour = {contiguous_hours}, element_at(delivered, -1).hour, NULL)",
        )
        .add(gaps=f"IF(origin_hour <= unbroken_until, array(), {gaps})")
    )
    field_exprs = {
        name: f"entry.{name}"
        for name in panel.rows.schema["delivered"].dataType.elementType.names
    }
    reindexed_entry = struct_expr(
        **field_exprs | {"hour": long_gaps.compressed_hour_index("entry.hour")}
    )
    past_end = long_gaps.compressed_hour_index("origin_hour")
    return panel_with_gaps.where("span > 0").add(
        entries=f"IF(size(gaps) = 0, delivered, transform(delivered, entry -> {reindexed_entry}))",
        past_end=past_end,
        n_hours=f"{past_end} - first_hour + 1",
        folds=long_gaps.gap_folds_expr("first_hour"),
    )


def _fill_missing_hours(panel: Panel) -> Panel:
    """Expand the sparse entries into dense hourly arrays.

    The target is filled from the history only. A covariate whose first value is in the horizon is
    backfilled as a constant over the history, so it leaks no information into model fitting.
    """
    spec = panel.spec.internal
    horizon_end = f"past_end + {spec.horizon}"
    week_hour = f"pmod(weekday(origin) * {SEASONAL_PERIOD} + hour(origin) - n_hours + 1, {HOURS_PER_WEEK})"
    covered_steps = "transform(filter(entries.hour, hour -> hour > past_end), hour -> hour - past_end)"
    column_exprs = {
        "repeated": long_gaps.REPEATED,
        "week_hour": week_hour,
        "target": _forward_fill_expr("target", "past_end"),
        **{
            name: _forward_fill_expr(name, horizon_end)
            for name in spec.announced_covariates
        },
        **{name: _lag_expr(name, spec.horizon) for name in spec.past_covariates},
        "weekend": _weekend_flags_expr(week_hour, f"n_hours + {spec.horizon}"),
        "actual": _null_padded_expr("target", horizon_end),
        "uncovered": f"array_except(sequence(1, {spec.horizon}), {covered_steps})",
    }
    summary_cols = to_aliased_columns(
        last_value="element_at(target, -1)", covered="size(uncovered) = 0"
    )
    filled_df = panel.add(**column_exprs).rows
    return replace(
        panel,
        rows=filled_df.select(
            *panel.keys,
            "origin",
            "n_hours",
            "span",
            "folds",
            *column_exprs,
            *summary_cols,
        ),
    )


def _forward_fill_expr(column: str, end: str) -> str:
    """Return SQL that forward-fills a column up to ``end`` and backfills leading nulls with the first non-null value."""
    run_length = f"coalesce(get(known, i + 1).hour, {end} + 1) - IF(i = 0, first_hour, entry.hour)"
    filled = let(
        "known",
        f"filter(entries, entry -> entry.{column} IS NOT NULL AND entry.hour <= {end})",
        f"""IF(size(known) = 0,
            array_repeat(double(NULL), {end} - first_hour + 1),
            flatten(transform(known, (entry, i) -> array_repeat(entry.{column}, {run_length}))))""",
    )
    return let(
        "given",
        _contiguous_values_expr(column, end),
        f"IF(forall(given, value -> value IS NOT NULL), given, {filled})",
    )


def _lag_expr(column: str, lag_hours: int) -> str:
    """Return SQL for the filled history lagged by ``lag_hours``, left-padded with the mean of the observed values."""
    observed = f"array_compact(transform(entries, entry -> IF(entry.hour <= past_end, entry.{column}, NULL)))"
    return f"concat(array_repeat({mean(observed)}, {lag_hours}), {_forward_fill_expr(column, 'past_end')})"


def _null_padded_expr(column: str, end: str) -> str:
    """Return SQL for the observed values up to ``end``, with a null for each missing hour."""
    n_missing = f"coalesce(get(known, i + 1).hour, {end} + 1) - entry.hour - 1"
    value = f"array(entry.{column})"
    padded = f"IF({n_missing} = 0, {value}, concat({value}, array_repeat(double(NULL), {n_missing})))"
    entries_in_range = f"filter(entries, entry -> entry.hour <= {end})"
    dense_values = let(
        "known", entries_in_range, f"flatten(transform(known, (entry, i) -> {padded}))"
    )
    return f"coalesce({_contiguous_values_expr(column, end)}, {dense_values})"


def _contiguous_values_expr(column: str, end: str) -> str:
    """Return SQL for the values up to ``end`` if the series is contiguous and reaches ``end``, otherwise null."""
    return f"IF({end} <= unbroken_until, slice(entries.{column}, 1, {end} - first_hour + 1), NULL)"


def _weekend_flags_expr(week_hour: str, length: str) -> str:
    """Return SQL for the weekend flags of ``length`` hours, starting at the given hour of the week."""
    week_flags = f"concat(array_repeat(0D, {SATURDAY * SEASONAL_PERIOD}), array_repeat(1D, {HOURS_PER_WEEK - SATURDAY * SEASONAL_PERIOD}))"
    return f"slice(flatten(array_repeat({week_flags}, int(({length}) / {HOURS_PER_WEEK}) + 2)), {week_hour} + 1, {length})"
