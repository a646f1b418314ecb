"""Production forecast issues, and their deviation from the latest known value for each hour.

An issue's ``lead_day`` ranges from 1 (the issue date) to 7. A measurement is treated as an issue with
``lead_day`` 0. A window partition therefore has at most eight rows per hour, regardless of polling frequency.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, first, struct, to_date, when

from gridweek.functions.clock import is_in_period
from gridweek.functions.codes import FORECAST, MEASURED, PRODUCTION_SOURCES
from gridweek.functions.columns import to_aliased_columns, struct_expr
from gridweek.functions.covariates import with_covariates
from gridweek.operators.align import HOUR, pivot_sources
from gridweek.settings import HORIZON_DAYS, PRODUCTION_VOLUMES
from gridweek.sources import readings

MEASUREMENT_LEAD_DAY = 0
PRODUCTION_COVARIATES = (*PRODUCTION_VOLUMES, "volume_wind", "volume_green")

_ISSUE_KEYS = (*HOUR, "lead_day")


def issues_from_exports(exports_df: DataFrame) -> DataFrame:
    """Extract issues from forecast export rows. A file's issue date is the date of its earliest hour."""
    issue_times_df = exports_df.groupBy("file_id").agg(F.min("time").alias("issued_at"))
    issues_df = exports_df.join(issue_times_df, "file_id").withColumn(
        "lead_day", _lead_day("issued_at")
    )
    return _pivot_issues(issues_df, order=("file_id",))


def issues_from_log(
    log_df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the issues and measurements for the hours in ``[start, end)`` that landed before ``end``."""
    readings_df = readings.select(log_df, PRODUCTION_SOURCES, None, start, end).where(
        is_in_period("landed_at", None, end)
    )
    classification = col("classification")
    lead_day = when(classification == MEASURED, MEASUREMENT_LEAD_DAY).when(
        classification == FORECAST, _lead_day("landed_at")
    )
    return _pivot_issues(
        readings_df.withColumn("lead_day", lead_day), readings.DELIVERY_ORDER
    )


def compute_revisions(issues_df: DataFrame) -> DataFrame:
    """Compare each issue with the latest issue for the same hour, whose lead day is ``against_day``.

    Returns one row per series, ``covariate`` and pair of lead days. ``bias`` and ``distance`` are the sums of the
    signed and absolute differences, normalized by the mean of both total volumes. Low-production hours thus have
    little weight, and outliers cannot push either magnitude above 2. Hours in which either volume is null or
    negative, or both are 0, are excluded.
    """
    lead_window = Window.partitionBy(*HOUR).orderBy("lead_day")
    latest_issue = first(struct("lead_day", *PRODUCTION_COVARIATES)).over(lead_window)
    pairs = (
        struct_expr(covariate=f"'{name}'", earlier=name, later=f"newest.{name}")
        for name in PRODUCTION_COVARIATES
    )
    return (
        issues_df.withColumn("newest", latest_issue)
        .where("lead_day > newest.lead_day")
        .selectExpr(
            "item_id",
            "lead_day",
            "newest.lead_day AS against_day",
            f"inline(array({', '.join(pairs)}))",
        )
        .where("earlier >= 0 AND later >= 0 AND earlier + later > 0")
        .groupBy("item_id", "covariate", "lead_day", "against_day")
        .agg(
            *to_aliased_columns(
                n_hours="count(*)",
                bias="2 * sum(earlier - later) / sum(earlier + later)",
                distance="2 * sum(abs(earlier - later)) / sum(earlier + later)",
            )
        )
    )


def _lead_day(issued_at_col: str) -> Column:
    day = datediff(to_date("time"), to_date(issued_at_col)) + 1
    return when(day.between(1, HORIZON_DAYS), day)


def _pivot_issues(readings_df: DataFrame, order: tuple[str, ...]) -> DataFrame:
    return with_covariates(
        pivot_sources(
            readings_df.where("lead_day IS NOT NULL"),
            PRODUCTION_SOURCES,
            order,
            _ISSUE_KEYS,
        )
    )
