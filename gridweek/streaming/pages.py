"""Parse and ingest API response pages as they arrive."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gridweek.functions.codes import ALL_SOURCES, MIX
from gridweek.operators.latest import get_latest_records
from gridweek.sources import pages
from gridweek.sources.tables import spread
from gridweek.storage.merged_table import MergeOnReadTable
from gridweek.streaming.job import StreamJob

_READING_KEY = ("item_id", "source_name", "classification", "time")
_ORDER_COLUMNS = ("page_id", "member_no")


class PageIngest(StreamJob):
    """Upserts the latest value of each reading from valid pages, and quarantines invalid pages and members."""

    source = "api_pages"

    @cached_property
    def readings(self) -> MergeOnReadTable:
        return self.table(
            "readings",
            self.by_day("to_date(time)"),
            lambda df: get_latest_records(df, _READING_KEY, _ORDER_COLUMNS),
        )

    @cached_property
    def rejects(self) -> MergeOnReadTable:
        return self.table(
            "rejected_pages", self.by_day("run_date"), lambda df: df.distinct()
        )

    def select(self, rows: DataFrame) -> DataFrame:
        return rows.where(col("source_name").isin(*ALL_SOURCES))

    def merge_batch(self, batch_df: DataFrame) -> None:
        parsed_df = pages.parse_pages(spread(batch_df)).persist()
        emission_factor = when(col("source_name") == MIX, col("emissionfactor")).alias(
            "emissionfactor"
        )
        try:
            self.rejects.merge(pages.rejected(parsed_df))
            self.readings.merge(
                pages.accepted(parsed_df).select(
                    *_READING_KEY, "volume", emission_factor, *_ORDER_COLUMNS
                )
            )
        finally:
            parsed_df.unpersist()

    def result(self) -> DataFrame:
        return self.readings.read().drop("member_no")
