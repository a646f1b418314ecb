"""Refresh forecasts as measurements arrive."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, struct

from gridweek.models.base import forecast_single_model
from gridweek.models.theta import Theta
from gridweek.operators.latest import get_latest_records
from gridweek.operators.panel import whole
from gridweek.operators.timeline import with_recency
from gridweek.settings import TARGET, WITHOUT_COVARIATES
from gridweek.storage.derived_table import DerivedTable
from gridweek.storage.merged_table import MergeOnReadTable, series_bucket_expr
from gridweek.streaming.job import StreamJob

_MIN_BUCKETS = 8


class RollingForecast(StreamJob):
    """Maintains a 28-day lookback window per series and a Theta forecast computed from it.

    A series' latest timestamp never decreases, so hours that fall out of the window can be evicted.
    This bounds the stored state at 672 rows per series and table layer.
    """

    source = "series_hours"

    @cached_property
    def runups(self) -> MergeOnReadTable:
        return self.table("runups", self._by_series, _get_latest_lookback)

    @cached_property
    def forecasts(self) -> DerivedTable:
        return self.result_table(
            self._by_series, self.runups, {"item_id": "item_id"}, _compute_forecasts
        )

    def select(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("item_id", "hour_start AS time", "row_id", TARGET)

    def merge_batch(self, batch_df: DataFrame) -> None:
        self.forecasts.follow(self.runups.merge(batch_df))

    def result(self) -> DataFrame:
        return self.forecasts.read().select("item_id", inline("week"))

    @property
    def _by_series(self) -> str:
        return series_bucket_expr(max(self.buckets, _MIN_BUCKETS))


def _get_latest_lookback(rows: DataFrame) -> DataFrame:
    return (
        with_recency(get_latest_records(rows, ["item_id", "time"], ["row_id"]))
        .where("recent")
        .select(*rows.columns)
    )


def _compute_forecasts(runups: DataFrame) -> DataFrame:
    forecast_df = forecast_single_model(whole(runups, WITHOUT_COVARIATES), Theta())
    return forecast_df.groupBy("item_id").agg(
        collect_list(struct("time", "step", "mean", "sigma")).alias("week")
    )
