"""A feed-forward network that predicts all nine deciles, trained on the pinball loss.

In each iteration, Spark computes the full-batch gradient, so partitioning only affects speed. It also computes the
Gram matrix of each layer's inputs. Preconditioning with it (Benzing, 2022) lets a few dozen iterations replace
thousands of small gradient steps. Only these aggregates, a few thousand numbers, are collected to the driver.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from statistics import NormalDist
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweek.functions.columns import to_aliased_columns
from gridweek.functions.kernels import matrix_udf
from gridweek.models.features import Features
from gridweek.models.shared import SharedModel, EarlyStopping
from gridweek.settings import DECILES, ForecastSpec
from gridweek.storage.versions import Version

_QUANTILE_LEVELS = np.array(list(DECILES.values()))
_MEAN_OUTPUT = f"outputs[{len(DECILES)}]"
_MOMENTUM = 0.5
_DAMPING = 0.003
_MAX_LINE_SEARCH_STEPS = 5
# Partial sums are merged in nondeterministic order. Rounding removes the resulting floating-point noise.
_DECIMALS = 7


class Neural(SharedModel):
    """A quantile regression network whose prediction intervals can be skewed and can depend on the weather."""

    name = "neural"
    spread = {
        decile: f"(outputs[{index}] - {_MEAN_OUTPUT})"
        for index, decile in enumerate(DECILES)
    }

    def __init__(self, layers: Sequence):
        """``layers`` holds one weight matrix per layer, with the bias in the last row."""
        self.layers = [np.asarray(layer) for layer in layers]

    @classmethod
    def fit(
        cls,
        examples: DataFrame | None,
        spec: ForecastSpec,
        stopping: EarlyStopping = EarlyStopping(),
        hidden_units: int = 48,
        step_size: float = 1.0,
    ) -> Self:
        features = Features(spec).in_advance
        layers = _init_layers(len(features), hidden_units)
        if examples is None:
            return cls(layers)
        iterations = _run_gradient_descent(
            examples.selectExpr("double(validates)", "surprise", *features),
            layers,
            step_size,
        )
        return cls(stopping.best_of(iterations, cls.name))

    def predict(self, horizon: DataFrame, spec: ForecastSpec) -> DataFrame:
        horizon = horizon.withColumn(
            "outputs",
            matrix_udf(partial(_predict_deciles, self.layers))(
                *Features(spec).in_advance
            ),
        )
        return horizon.select(
            "*",
            *to_aliased_columns(
                neural_mean=f"anchor + scale * {_MEAN_OUTPUT}",
                neural_sigma="anchor_sigma",
            ),
        )

    def save(self, version: Version) -> None:
        version.manifest[self.name] = [layer.tolist() for layer in self.layers]

    @classmethod
    def load(cls, version: Version) -> Self:
        return cls(version.manifest[cls.name])


def _init_layers(n_features: int, hidden_units: int) -> list[np.ndarray]:
    """Initialize a random hidden layer and an output layer that predicts the standard normal deciles."""
    hidden = np.random.default_rng(0).normal(
        0, np.sqrt(2 / n_features), (n_features + 1, hidden_units)
    )
    return [
        hidden,
        np.vstack(
            [
                np.zeros((hidden_units, len(_QUANTILE_LEVELS))),
                list(map(NormalDist().inv_cdf, _QUANTILE_LEVELS)),
            ]
        ),
    ]


def _forward(
    layers: Sequence[np.ndarray], features: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Run the forward pass and return each layer's inputs, with a bias column of ones appended, and the outputs."""
    inputs, values = [], np.arcsinh(features)
    for layer in layers:
        inputs.append(
            np.column_stack(
                [np.maximum(values, 0) if inputs else values, np.ones(len(values))]
            )
        )
        values = inputs[-1] @ layer
    return inputs, values


def _predict_deciles(layers: Sequence[np.ndarray], features: np.ndarray) -> np.ndarray:
    """Return the predicted deciles, sorted to prevent quantile crossing, followed by their mean."""
    outputs = np.sort(_forward(layers, features)[1], axis=1)
    return np.column_stack([outputs, outputs.mean(axis=1)])


def _compute_partition_gradients(
    layers: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's row count, training and validation losses, and each layer's Gram matrix and gradient."""
    totals = 0.0
    for batch in batches:
        is_validation, labels, features = np.split(
            np.column_stack(batch.columns), [1, 2], axis=1
        )
        inputs, outputs = _forward(layers, features)
        grad = (outputs > labels) - _QUANTILE_LEVELS
        losses = (grad * (outputs - labels)).sum(axis=1) @ np.hstack(
            [1 - is_validation, is_validation]
        )
        grad, layer_stats = grad * (1 - is_validation), []
        for layer, layer_input in zip(reversed(layers), reversed(inputs)):
            layer_stats.insert(0, layer_input.T @ np.hstack([layer_input, grad]))
            grad = (grad @ layer[:-1].T) * (layer_input[:, :-1] > 0)
        totals = totals + np.concatenate([len(labels), losses, *layer_stats], axis=None)
    yield pa.record_batch(
        {"index": np.arange(np.size(totals)), "total": np.atleast_1d(totals)}
    )


def _compute_loss_and_directions(
    examples: DataFrame, layers: list[np.ndarray]
) -> tuple[float, float, list[np.ndarray]]:
    """Compute the training loss, validation loss and each layer's descent direction in one pass over the examples."""
    hidden, output = layers
    partial_sums_df = examples.mapInArrow(
        partial(_compute_partition_gradients, layers), "index long, total double"
    )
    totals = (
        partial_sums_df.groupBy("index")
        .agg(F.sum("total"))
        .toArrow()
        .sort_by("index")[1]
        .to_numpy()
    )
    means = np.round(totals[1:] / totals[0], _DECIMALS)
    losses, *layer_stats = np.split(means, [2, 2 + len(hidden) * sum(hidden.shape)])
    # The output weights amplify changes to the hidden layer, so scale down its update as they grow.
    gains = (max(1.0, np.sum(output[:-1] ** 2)), 1.0)
    directions = []
    for layer, stats, gain in zip(layers, layer_stats, gains):
        gram, gradient = np.hsplit(stats.reshape(len(layer), -1), [len(layer)])
        directions.append(
            -np.linalg.solve(gram + _DAMPING * np.eye(len(layer)), gradient) / gain
        )
    return *losses, directions


def _run_gradient_descent(
    examples: DataFrame, layers: list[np.ndarray], step_size: float
) -> Iterator[tuple[list, float]]:
    """Yield the layers and their validation loss at each iteration, using a backtracking line search."""
    loss, validation_loss, directions = _compute_loss_and_directions(examples, layers)
    velocities = (0.0, 0.0)
    while True:
        yield layers, validation_loss
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            velocities = [
                _MOMENTUM * velocity + step_size * direction
                for velocity, direction in zip(velocities, directions)
            ]
            trial_layers = [
                layer + velocity for layer, velocity in zip(layers, velocities)
            ]
            trial_result = _compute_loss_and_directions(examples, trial_layers)
            if trial_result[0] < loss:
                layers, (loss, validation_loss, directions), step_size = (
                    trial_layers,
                    trial_result,
                    step_size * 1.1,
                )
                break
            velocities, step_size = (0.0, 0.0), step_size / 3
