"""Direct multi-step forecasting with gradient-boosted trees (Friedman, 2001)."""

from collections.abc import Mapping
from functools import partial
from typing import Self

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from gridweek.functions.columns import to_aliased_columns
from gridweek.models.features import Features, rehearsals
from gridweek.models.leaf_bands import LeafBands, with_binned_features
from gridweek.models.shared import SharedModel, EarlyStopping
from gridweek.operators.panel import Panel
from gridweek.settings import DECILES, ForecastSpec
from gridweek.storage.versions import Version
from gridweek.storage.workspace import concurrently, stage

# With fewer validation errors than this, normal prediction intervals are safer than empirical ones.
_MIN_BAND_HOURS = 1000


class Direct(SharedModel):
    """A single tree ensemble for all series, trained with absolute loss. Predictions are never fed back as inputs.

    Deciles are estimated from backtest errors. ``leaf`` identifies the error distribution used for each hour.
    """

    name = "direct"
    spread = {decile: f"direct_spread[{index}]" for index, decile in enumerate(DECILES)}
    details = ("leaf",)

    def __init__(
        self, trees: GBTRegressionModel | None, bands: LeafBands | None = None
    ):
        """Without ``trees`` the correction is zero, and without ``bands`` the intervals are normal.

        Either may be missing when there is too little training data.
        """
        self.trees = trees
        self.bands = bands

    @classmethod
    def train(
        cls,
        panel: Panel,
        examples: DataFrame | None,
        stopping: EarlyStopping = EarlyStopping(),
    ) -> Self:
        """Fit the trees, then fit the prediction intervals to their residuals on the panel's backtest folds."""
        features = Features(panel.spec)
        feature_exprs = features.in_advance | features.doubts
        backtest_df = rehearsals(panel).horizon(
            miss=f"try_divide(actual[t] - ({features.anchor}), scale)", **feature_exprs
        )
        model, backtest_df = concurrently(
            panel.rows.sparkSession,
            partial(cls.fit, examples, panel.spec, stopping),
            partial(
                stage,
                backtest_df.where("miss IS NOT NULL").select("miss", *feature_exprs),
                "rehearsals",
            ),
        )
        if backtest_df.count() < _MIN_BAND_HOURS:
            return model
        errors_df = model._corrected(backtest_df, panel.spec).withColumn(
            "error", expr("miss - correction")
        )
        return cls(model.trees, LeafBands.fit(errors_df, list(features.doubts)))

    @classmethod
    def fit(
        cls,
        examples: DataFrame | None,
        spec: ForecastSpec,
        stopping: EarlyStopping = EarlyStopping(),
        depth: int = 3,
        step_size: float = 0.8,
        min_leaf_hours: int = 200,
    ) -> Self:
        if examples is None:
            return cls(None)
        estimator = GBTRegressor(
            labelCol="surprise",
            predictionCol="correction",
            lossType="absolute",
            validationIndicatorCol="validates",
            validationTol=stopping.min_gain,
            maxIter=stopping.max_rounds,
            maxDepth=depth,
            stepSize=step_size,
            minInstancesPerNode=min_leaf_hours,
            seed=0,
        )
        trees = estimator.fit(
            with_binned_features(
                examples, Features(spec).in_advance, "features", to_learn=True
            )
        )
        if trees.getNumTrees == stopping.max_rounds:
            stopping.warn_of_limit(cls.name)
        return cls(trees)

    def hourly_formulas(self, spec: ForecastSpec) -> Mapping[str, str]:
        return {**super().hourly_formulas(spec), **Features(spec).doubts}

    def predict(self, horizon: DataFrame, spec: ForecastSpec) -> DataFrame:
        horizon = self._corrected(horizon, spec).select(
            "*", *to_aliased_columns(direct_mean="anchor + scale * correction")
        )
        if self.bands is None:
            normal_spread = f"array({', '.join(SharedModel.spread.values())})"
            return horizon.select(
                "*",
                *to_aliased_columns(
                    direct_sigma="anchor_sigma",
                    direct_spread=normal_spread,
                    leaf="int(NULL)",
                ),
            )
        return self.bands.apply(horizon).select(
            "*",
            *to_aliased_columns(direct_sigma="scale", direct_spread="error_deciles"),
        )

    def save(self, version: Version) -> None:
        version.manifest[self.name] = {"has_trees": self.trees is not None}
        concurrently(
            version.folder.spark,
            lambda: self.trees and self.trees.save((version.folder / self.name).path),
            lambda: self.bands and self.bands.save(version),
        )

    @classmethod
    def load(cls, version: Version) -> Self:
        def load_trees() -> GBTRegressionModel | None:
            has_trees = version.manifest[cls.name]["has_trees"]
            return (
                GBTRegressionModel.load((version.folder / cls.name).path)
                if has_trees
                else None
            )

        return cls(
            *concurrently(
                version.folder.spark, load_trees, partial(LeafBands.load, version)
            )
        )

    def _corrected(self, df: DataFrame, spec: ForecastSpec) -> DataFrame:
        if self.trees is None:
            return df.withColumn("correction", lit(0.0))
        return self.trees.transform(
            with_binned_features(df, Features(spec).in_advance, "features")
        )
