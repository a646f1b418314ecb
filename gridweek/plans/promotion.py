"""Champion/challenger promotion: a retrained model replaces a series' stored model only if its error is lower."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from gridweek.functions.columns import to_aliased_columns
from gridweek.models import regression
from gridweek.operators.latest import get_latest_records
from gridweek.storage.merged_table import MergeOnReadTable, series_bucket_expr

_MODEL_COLUMNS = ("model_version", *regression.PARAMETERS)
_MIN_IMPROVEMENT = 1e-9


class RegressionRegistry:
    """Registry of each series' champion regression model and the outcome of its latest challenger evaluation."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 1):
        self._table = MergeOnReadTable(
            spark, folder, series_bucket_expr(buckets), _get_latest_models
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "item_id",
            "outcome",
            "model_version",
            "old_mae",
            "new_mae",
            *regression.PARAMETERS,
        )

    def seed(self, models: DataFrame, version: int) -> None:
        """Register the initial models without evaluating them."""
        defaults = {
            "outcome": "'inserted'",
            "old_mae": "double(NULL)",
            "new_mae": "double(NULL)",
        }
        seed_df = models.withColumn("model_version", lit(version)).select(
            "item_id", *_MODEL_COLUMNS, *to_aliased_columns(**defaults)
        )
        self._merge(seed_df, version)

    def challenge(self, models: DataFrame, version: int, window: DataFrame) -> None:
        """Score champion and challenger on the same ``window`` of covariates and actuals, and keep the better model.

        Series already evaluated against this version or a later one are skipped, so the operation is idempotent.
        """
        champions_df = self._table.read()
        challengers_df = models.withColumn("model_version", lit(version))
        scores_df = _score_models(challengers_df, window, "new").join(
            _score_models(champions_df, window, "old", "challenged_by"),
            "item_id",
            "left",
        )
        outcome = (
            when(isnull("old"), "inserted")
            .when(col("old_mae") - col("new_mae") > _MIN_IMPROVEMENT, "promoted")
            .otherwise("kept")
        )
        winner = when(outcome == "kept", col("old")).otherwise(col("new"))
        decisions_df = (
            scores_df.where(isnull("challenged_by") | (col("challenged_by") < version))
            .withColumns({"outcome": outcome, "winner": winner})
            .select("item_id", "winner.*", "outcome", "old_mae", "new_mae")
        )
        self._merge(decisions_df, version)

    def _merge(self, updates_df: DataFrame, version: int) -> None:
        self._table.merge(
            updates_df.withColumn("challenged_by", lit(version)), combined=True
        )


def _get_latest_models(models: DataFrame) -> DataFrame:
    return get_latest_records(models, ["item_id"], ["challenged_by"])


def _score_models(
    models: DataFrame, window: DataFrame, label: str, *extra_columns: str
) -> DataFrame:
    """Return one row per model, with the model in a struct named ``label`` and its MAE on the evaluation window."""
    joined_df = models.join(
        window.select("item_id", "actual", *regression.TERMS.values()),
        "item_id",
        "left",
    )
    return joined_df.groupBy(
        "item_id", struct(*_MODEL_COLUMNS).alias(label), *extra_columns
    ).agg(expr(f"avg(abs({regression.prediction()} - actual))").alias(f"{label}_mae"))
