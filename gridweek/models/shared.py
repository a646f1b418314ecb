"""Base class, training examples and early stopping for global models trained across all series."""

import logging
from abc import abstractmethod
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice
from typing import Self, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, to_date, xxhash64

from gridweek.models.base import Model
from gridweek.models.features import SIGMA, Features, with_features
from gridweek.operators.panel import Panel
from gridweek.settings import ForecastSpec
from gridweek.storage.versions import Version
from gridweek.storage.workspace import stage

logger = logging.getLogger(__name__)

T = TypeVar("T")


@dataclass(frozen=True)
class EarlyStopping:
    """Early stopping based on the loss on a held-out ``validation_share`` of the days.

    Training stops after ``patience`` consecutive rounds with a relative improvement below ``min_gain``; boosting
    stops at the first such round. ``max_rounds`` is only a safety limit, and reaching it logs a warning.
    """

    validation_share: float = 0.2
    min_gain: float = 0.002
    patience: int = 3
    max_rounds: int = 200

    def best_of(self, rounds: Iterator[tuple[T, float]], model_name: str) -> T:
        """Consume (parameters, validation loss) pairs until training should stop, and return the best parameters."""
        (best_parameters, best_loss), stalled_rounds = next(rounds), 0
        for parameters, loss in islice(rounds, self.max_rounds):
            stalled_rounds = (
                0 if loss < best_loss * (1 - self.min_gain) else stalled_rounds + 1
            )
            if loss < best_loss:
                best_parameters, best_loss = parameters, loss
            if stalled_rounds >= self.patience:
                return best_parameters
        self.warn_of_limit(model_name)
        return best_parameters

    def warn_of_limit(self, model_name: str) -> None:
        logger.warning(
            "The model %s was still improving after %d rounds; raise max_rounds",
            model_name,
            self.max_rounds,
        )


class SharedModel(Model):
    """A global model with one set of parameters for all series, trained once and then persisted."""

    needs_covariates = True
    responses = "slopes"
    learns_from_lags = False

    def prepare(self, panel: Panel) -> Panel:
        return with_features(panel)

    def hourly_formulas(self, spec: ForecastSpec) -> Mapping[str, str]:
        features = Features(spec)
        return {
            "anchor": features.anchor,
            "scale": "scale",
            "anchor_sigma": SIGMA,
            **features.in_advance,
        }

    @classmethod
    def train(
        cls,
        panel: Panel,
        examples: DataFrame | None,
        stopping: EarlyStopping = EarlyStopping(),
    ) -> Self:
        """Call ``fit``. Subclasses may also learn from the panel that the examples were built from."""
        return cls.fit(examples, panel.spec, stopping)

    @classmethod
    @abstractmethod
    def fit(
        cls,
        examples: DataFrame | None,
        spec: ForecastSpec,
        stopping: EarlyStopping = EarlyStopping(),
    ) -> Self:
        """Train on the output of ``build_training_examples``. Given None, return a model that predicts zero ``surprise``."""

    @abstractmethod
    def save(self, version: Version) -> None:
        """Write the parameters to a model store version."""

    @classmethod
    @abstractmethod
    def load(cls, version: Version) -> Self:
        """Load a model written by ``save``."""


def build_training_examples(
    panel: Panel,
    model_classes: Collection[type[SharedModel]],
    stopping: EarlyStopping = EarlyStopping(),
) -> DataFrame | None:
    """Return the historical hours with a ``surprise`` label, the features ``model_classes`` need, and a ``validates`` flag.

    The examples are staged once in the shared folder without a shuffle, since no model depends on their partitioning.
    Returns None if either the training or the validation split is empty.
    """
    features = Features(panel.spec)
    feature_exprs = features.in_advance | (
        features.lags
        if any(model_cls.learns_from_lags for model_cls in model_classes)
        else {}
    )
    hours = (
        with_features(panel)
        .fittable()
        .past(surprise=features.surprise, **feature_exprs)
        .where("surprise IS NOT NULL")
    )
    is_validation = (
        pmod(xxhash64(*panel.keys, to_date("time")), lit(1000))
        < 1000 * stopping.validation_share
    )
    examples = stage(
        hours.select(is_validation.alias("validates"), "surprise", *feature_exprs),
        "examples",
    )
    return (
        examples
        if examples.selectExpr("max(validates) AND NOT min(validates)").first()[0]
        else None
    )
