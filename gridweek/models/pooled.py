"""Pooled regression across all series, with shared covariate coefficients and a per-series intercept."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweek.functions.columns import double, to_aliased_columns
from gridweek.settings import MEASURES, TARGET
from gridweek.storage.workspace import stage

_TERMS = {
    "coef_green": "green_share",
    "coef_weekend": "weekend",
    "coef_temperature": "air_temperature",
}
# Directions with less than this fraction of the largest variance are treated as rounding noise.
_RANK_TOLERANCE = 1e-12


def fit(hours: DataFrame) -> DataFrame:
    """Return the intercept, ``rmse`` and shared coefficients for each series with at least one complete hour.

    Green production is normalised by the series' average total volume, so that large and small regions
    can share a coefficient.
    """
    complete_hours = hours.dropna(subset=list(MEASURES)).where("total_volume > 0")
    examples = complete_hours.selectExpr(
        "item_id",
        TARGET,
        "volume_green / avg(total_volume) OVER (PARTITION BY item_id) AS green_share",
        "double(weekend) AS weekend",
        "air_temperature",
    )
    examples = stage(examples, "pooled-examples")
    coefficients = {
        name: double(value)
        for name, value in zip(_TERMS, _fit_pooled_coefficients(examples))
    }
    residual = TARGET + "".join(
        f" - ({coefficients[name]}) * {column}" for name, column in _TERMS.items()
    )
    stddev = f"stddev_pop({residual})"
    return examples.groupBy("item_id").agg(
        *to_aliased_columns(
            n_hours="count(*)",
            intercept=f"avg({residual})",
            **coefficients,
            rmse=f"IF({stddev} < 1e-9, 0, {stddev})",
        )
    )


def _fit_pooled_coefficients(examples: DataFrame) -> np.ndarray:
    """Sum the cross-products, centred within each series, and solve the resulting normal equations."""
    covariates = list(_TERMS.values())
    cross_products = {
        f"{left}_by_{right}": f"regr_sxy({left}, {right})"
        for left, right in product(covariates, [*covariates, TARGET])
    }
    totals = (
        examples.groupBy("item_id")
        .agg(*to_aliased_columns(**cross_products))
        .select(*map(F.sum, cross_products))
        .first()
    )
    augmented_matrix = np.array([total or 0.0 for total in totals]).reshape(
        len(covariates), -1
    )
    return np.linalg.lstsq(
        augmented_matrix[:, :-1], augmented_matrix[:, -1], rcond=_RANK_TOLERANCE
    )[0]
