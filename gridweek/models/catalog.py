"""Registry of model types by name, and the model sets used by jobs."""

from collections.abc import Collection, Iterable
from functools import partial

from gridweek.models.arima import Arima
from gridweek.models.base import Model
from gridweek.models.direct import Direct
from gridweek.models.features import materialize_features
from gridweek.models.global_recursive import GlobalRecursive
from gridweek.models.neural import Neural
from gridweek.models.recursive import Recursive
from gridweek.models.regression import Regression
from gridweek.models.seasonal_naive import SeasonalNaive
from gridweek.models.shared import SharedModel, EarlyStopping, build_training_examples
from gridweek.models.smoothing import ExponentialSmoothing
from gridweek.models.theta import Theta
from gridweek.operators.panel import Panel
from gridweek.storage.workspace import concurrently

MODEL_TYPES: dict[str, type[Model]] = {
    model_type.name: model_type
    for model_type in (
        SeasonalNaive,
        ExponentialSmoothing,
        Theta,
        Regression,
        Recursive,
        Direct,
        GlobalRecursive,
        Arima,
        Neural,
    )
}

# Inexpensive models that are fitted per series and need no separate training run.
CLASSICAL_MODELS = ("seasonal_naive", "ets", "theta", "regression", "recursive")
DEFAULT_CANDIDATES = (*CLASSICAL_MODELS, "direct")


def without(names: Iterable[str], excluded: Collection[str]) -> list[str]:
    """Return the names not in ``excluded``. Exclusions that match no name are ignored."""
    remaining = [name for name in names if name not in excluded]
    if not remaining:
        raise ValueError("Every model type is excluded")
    return remaining


def prepare_models(
    names: Iterable[str], panel: Panel, early_stopping: EarlyStopping = EarlyStopping()
) -> tuple[Panel, list[Model]]:
    """Return the panel to forecast and the named models. Shared models are first trained on the panel's history."""
    model_types = [_get_model_type(name) for name in names]
    shared_types = [
        model_type for model_type in model_types if issubclass(model_type, SharedModel)
    ]
    if not shared_types:
        return panel, [model_type() for model_type in model_types]
    panel = materialize_features(panel)
    examples = build_training_examples(panel, shared_types, early_stopping)
    factories = (
        (
            partial(model_type.train, panel, examples, early_stopping)
            if model_type in shared_types
            else model_type
        )
        for model_type in model_types
    )
    return panel, concurrently(panel.rows.sparkSession, *factories)


def _get_model_type(name: str) -> type[Model]:
    if name not in MODEL_TYPES:
        raise ValueError(
            f"Unknown model type {name!r}; choose from {list(MODEL_TYPES)}"
        )
    return MODEL_TYPES[name]
