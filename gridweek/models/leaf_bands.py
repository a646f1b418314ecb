"""Prediction intervals from a model's validation errors, grouped by a shallow decision tree (Meinshausen, 2006).

The tree groups hours by expected error magnitude, and each leaf stores the deciles of its own errors. Intervals can
therefore be skewed, heavy-tailed, and wider at long lead times or after a volatile week. No distribution is assumed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    percentile,
    sinh,
    transform,
)

from gridweek.operators.sizing import repartition_by_row_count
from gridweek.settings import DECILES
from gridweek.storage.versions import Version
from gridweek.storage.workspace import stage

_NUM_BINS = 16
_NAME = "leaf_bands"


@dataclass(frozen=True)
class LeafBands:
    """A decision tree over the ``inputs`` columns, with the error deciles of each leaf."""

    inputs: Sequence[str]
    tree: DecisionTreeRegressionModel
    deciles: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        hours: DataFrame,
        inputs: Sequence[str],
        depth: int = 3,
        min_leaf_hours: int = 5000,
    ) -> Self:
        """Fit on a non-empty DataFrame of hourly rows with an ``error`` column.

        Hourly errors are autocorrelated, so each leaf needs thousands of rows. Errors are quantized on an asinh scale,
        which compresses outliers, so the exact deciles come from a bounded histogram regardless of partitioning.
        """
        errors_df = stage(
            hours.selectExpr("rint(256 * asinh(error)) / 256 AS error", *inputs),
            "band-errors",
        )
        errors_df = errors_df.withColumn("error_size", F.abs("error"))
        estimator = DecisionTreeRegressor(
            featuresCol="band_features",
            labelCol="error_size",
            predictionCol="",
            leafCol="leaf",
            maxDepth=depth,
            minInstancesPerNode=min_leaf_hours,
            seed=0,
        )
        tree = estimator.fit(
            with_binned_features(errors_df, inputs, "band_features", to_learn=True)
        )
        with_leaf_df = tree.transform(
            with_binned_features(errors_df, inputs, "band_features")
        )
        deciles = transform(percentile("error", list(DECILES.values())), sinh)
        leaf_rows = sorted(with_leaf_df.groupBy("leaf").agg(deciles).collect())
        return cls(list(inputs), tree, [leaf_deciles for _, leaf_deciles in leaf_rows])

    def apply(self, hours: DataFrame) -> DataFrame:
        """Add the ``leaf`` and ``error_deciles`` columns."""
        with_leaf_df = self.tree.transform(
            with_binned_features(hours, self.inputs, "band_features")
        )
        leaf = col("leaf").cast("int")
        return with_leaf_df.withColumns(
            {"leaf": leaf, "error_deciles": get(lit(self.deciles), leaf)}
        )

    def save(self, version: Version) -> None:
        version.manifest[_NAME] = {"inputs": self.inputs, "deciles": self.deciles}
        self.tree.save((version.folder / _NAME).path)

    @classmethod
    def load(cls, version: Version) -> Self | None:
        """Load the bands saved in ``version``, or return None if there are none."""
        metadata = version.manifest.get(_NAME)
        return metadata and cls(
            tree=DecisionTreeRegressionModel.load((version.folder / _NAME).path),
            **metadata,
        )


def with_binned_features(
    hours: DataFrame, inputs: Sequence[str], output_col: str, to_learn: bool = False
) -> DataFrame:
    """Discretize the ``inputs`` into fixed bins and assemble them into a vector column.

    All features share one scale, so the same bins suit them all. MLlib would derive its own from a
    partition-dependent sample.

    MLlib stores hundreds of bytes per training row and scans them for every level of every tree. With ``to_learn``,
    the raw inputs are therefore dropped and the rows are counted and repartitioned to bound the task size.
    """
    bins = (
        expr(f"tinyint(rint({_NUM_BINS - 1} / (1 + exp(-2 * {name}))))")
        for name in inputs
    )
    binned_df = hours.withColumn(output_col, array(*bins))
    if to_learn:
        binned_df = repartition_by_row_count(
            binned_df.drop(*inputs), hours.count(), weight=2
        )
    nominal_attrs = [
        {"idx": index, "name": f"{name}_bin", "num_vals": _NUM_BINS}
        for index, name in enumerate(inputs)
    ]
    assembled_df = binned_df.withColumn(
        output_col, array_to_vector(col(output_col).cast("array<double>"))
    )
    return assembled_df.withMetadata(
        output_col,
        {
            "ml_attr": {
                "attrs": {"nominal": nominal_attrs},
                "num_attrs": len(nominal_attrs),
            }
        },
    )
