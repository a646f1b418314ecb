"""Exact earliest-deadline-first scheduling of jobs that take one slot each, without a single-task bottleneck.

The slots that a set of jobs occupies depend only on their release times, not on their priorities, and no job is
delayed by a lower-priority one. So the occupied slots are computed for all jobs first, and then repeatedly divided
among smaller groups of jobs with adjacent priority ranks, until every group is a single job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from gridweek.llm.support.frames import StagingArea
from gridweek.llm.support.ordering import with_running_totals

# A higher fanout needs fewer passes, but each pass produces up to this many rows per slot.
_SPLIT_FANOUT = 32


def assign_slots(
    jobs: DataFrame,
    priority_cols: Sequence[str],
    bucket_size: int,
    staging: StagingArea,
) -> DataFrame:
    """Add ``slot``, giving each slot to the first job by ``priority_cols`` among those waiting since their ``release``.

    ``priority_cols`` must form a unique key. Time buckets of ``bucket_size`` slots are processed in parallel;
    the bucket size does not affect the result.
    """
    ranked = with_running_totals(
        jobs.withColumn("weight", lit(1)), priority_cols, staging
    )
    ranked = staging.stage(ranked.select(*jobs.columns, col("before").alias("rank")))
    n_jobs, group_size = ranked.count(), 1
    while group_size < n_jobs:
        group_size *= _SPLIT_FANOUT
    slots = _compute_occupied_slots(ranked, bucket_size).withColumn(
        "rank", lit(0).cast("long")
    )
    while group_size > 1:
        slots = staging.stage(
            _refine_slot_ranks(ranked, slots, group_size, bucket_size)
        )
        group_size //= _SPLIT_FANOUT
    return ranked.join(slots, "rank").drop("rank")


def _compute_occupied_slots(jobs: DataFrame, bucket_size: int) -> DataFrame:
    """Return the occupied slots. Jobs released together start at their release time, or once earlier jobs finish."""
    arrivals = (
        jobs.groupBy("release")
        .count()
        .selectExpr("release AS time", "count AS change", "release AS floor")
    )
    starts = _with_queue_level(arrivals.withColumn("queue", lit(0)), bucket_size)
    return starts.selectExpr("explode(sequence(level, level + change - 1)) AS slot")


def _refine_slot_ranks(
    jobs: DataFrame, slots: DataFrame, group_size: int, bucket_size: int
) -> DataFrame:
    """Refine each slot's ``rank`` from the first rank of its group to the first rank of the subgroup that occupies it.

    Queue ``n`` of a group holds the jobs of its subgroups up to ``n``. A slot skips one subgroup per empty queue.
    """
    subgroup_size = group_size // _SPLIT_FANOUT
    last_subgroup = _SPLIT_FANOUT - 1
    queue_expr = f"explode(sequence(rank div {subgroup_size}, rank div {group_size} * {_SPLIT_FANOUT} + {last_subgroup})) AS queue"
    arrivals = jobs.selectExpr("rank", "release AS time", "1 AS change")
    events = arrivals.union(slots.selectExpr("rank", "slot", "-1")).selectExpr(
        queue_expr, "time", "change", "0 AS floor"
    )
    dequeues_by_slot = (
        _with_queue_level(events, bucket_size)
        .where("change < 0")
        .groupBy(col("time").alias("slot"))
    )
    return dequeues_by_slot.agg(
        expr(f"(min(queue) + count_if(level = 0)) * {subgroup_size} AS rank")
    )


def _with_queue_level(events: DataFrame, bucket_size: int) -> DataFrame:
    """Add ``level``, the running sum of ``change`` per ``queue`` before each event, clamped below at each ``floor``.

    Each ``time`` bucket is summed independently, and only one row per bucket is carried over to later buckets.
    """
    bucket_window = Window.partitionBy("queue", "stretch").orderBy(
        "time", desc("change")
    )
    bucket_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    events = (
        events.withColumn("stretch", expr(f"time div {bucket_size}"))
        .withColumn("before", F.sum("change").over(bucket_window) - col("change"))
        .withColumn("lift", F.max(col("floor") - col("before")).over(bucket_window))
    )
    preceding_buckets = (
        Window.partitionBy("queue")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        events.groupBy("queue", "stretch")
        .agg(F.sum("change").alias("change"), F.max("lift").alias("lift"))
        .withColumn("before", coalesce(F.sum("change").over(preceding_buckets), lit(0)))
        .withColumn(
            "carry",
            col("before") + F.max(col("lift") - col("before")).over(preceding_buckets),
        )
        .select("queue", "stretch", "carry")
    )
    return events.join(carryover, ["queue", "stretch"]).withColumn(
        "level", expr("before + greatest(lift, carry)")
    )
