"""Greedy ensemble selection with replacement (Caruana et al., 2004)."""

from collections import Counter
from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridweek.evaluation.scores import TIE_DECIMALS, pinball
from gridweek.functions.columns import double
from gridweek.settings import DECILES

DEFAULT_ENSEMBLE_SIZE = 10

# An ensemble is identified by the sorted tuple of its model names, including repeats.
EnsembleMembers = tuple[str, ...]


class SelectionStep(NamedTuple):
    """The model added in one selection round and the resulting ensemble loss."""

    model_name: str
    wql: float


def run_greedy_selection(
    validation_df: DataFrame,
    model_names: Sequence[str],
    ensemble_size: int = DEFAULT_ENSEMBLE_SIZE,
) -> list[SelectionStep]:
    """Iteratively add the model that minimizes the loss of the averaged ensemble forecast.

    ``validation_df`` has one struct column per model. Each scan evaluates all candidates for the next
    two rounds and collects one loss per ensemble. Returns an empty list if there are no actuals.
    """
    decile_exprs = (
        f"array({', '.join(f'`{name}`.{decile}' for decile in DECILES)}) AS `{name}`"
        for name in model_names
    )
    labeled_df = (
        validation_df.where("actual IS NOT NULL")
        .selectExpr("actual", *decile_exprs)
        .persist()
    )
    errors_df = _compute_decile_errors(labeled_df, model_names)
    steps: list[SelectionStep] = []
    losses: dict[EnsembleMembers, float | None] = {}
    try:
        for _ in range(ensemble_size):
            selected = [step.model_name for step in steps]
            candidates = {
                name: _make_ensemble_key(*selected, name)
                for name in sorted(model_names)
            }
            if any(ensemble not in losses for ensemble in candidates.values()):
                lookahead = (
                    _make_ensemble_key(*selected, *pair)
                    for pair in combinations_with_replacement(model_names, 2)
                )
                losses = _compute_ensemble_losses(
                    errors_df, [*candidates.values(), *lookahead]
                )
            if None in losses.values():
                return []
            best_model = min(
                candidates,
                key=lambda name: round(losses[candidates[name]], TIE_DECIMALS),
            )
            steps.append(SelectionStep(best_model, losses[candidates[best_model]]))
    finally:
        labeled_df.unpersist()
    return steps


def compute_selection_weights(steps: Sequence[SelectionStep]) -> dict[str, float]:
    """Weight each selected model by the fraction of rounds in which it was selected."""
    return {
        name: count / len(steps)
        for name, count in Counter(step.model_name for step in steps).items()
    }


def get_uniform_weights(model_names: Sequence[str]) -> dict[str, float]:
    return dict.fromkeys(model_names, 1 / len(model_names))


def fit_ensemble_weights(
    validation_df: DataFrame, model_names: Sequence[str]
) -> dict[str, float]:
    """Return every model's weight at the lowest-loss round of greedy selection.

    The validation loss is therefore never worse than that of the best single model. Falls back to
    uniform weights if there is no validation data.
    """
    steps = (
        run_greedy_selection(validation_df, model_names) if len(model_names) > 1 else []
    )
    if not steps:
        return get_uniform_weights(model_names)
    losses = [round(step.wql, TIE_DECIMALS) for step in steps]
    return dict.fromkeys(model_names, 0.0) | compute_selection_weights(
        steps[: losses.index(min(losses)) + 1]
    )


def selection_steps_to_df(
    spark: SparkSession, steps: Sequence[SelectionStep]
) -> DataFrame:
    """Return one row per selection round, in order, with the selected model's final ``weight``."""
    weights = compute_selection_weights(steps)
    columns = {
        "round_no": pa.array(range(1, len(steps) + 1), pa.int32()),
        "model_name": pa.array([step.model_name for step in steps], pa.string()),
        "wql": pa.array([step.wql for step in steps], pa.float64()),
        "weight": pa.array([weights[step.model_name] for step in steps], pa.float64()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def _make_ensemble_key(*model_names: str) -> EnsembleMembers:
    return tuple(sorted(model_names))


def _compute_decile_errors(
    labeled_df: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Return each model's error per scored hour and decile. An ensemble's error is the mean over its members."""
    levels_expr = f"posexplode(array({', '.join(map(double, DECILES.values()))})) AS (decile, level)"
    error_exprs = (f"actual - `{name}`[decile] AS `{name}`" for name in model_names)
    return labeled_df.selectExpr("*", levels_expr).selectExpr(
        "actual", "level", *error_exprs
    )


def _compute_ensemble_losses(
    errors_df: DataFrame, ensembles: Sequence[EnsembleMembers]
) -> dict[EnsembleMembers, float | None]:
    def loss_expr(ensemble: EnsembleMembers) -> str:
        error_expr = " + ".join(
            f"{double(count / len(ensemble))} * `{name}`"
            for name, count in Counter(ensemble).items()
        )
        return f"try_divide(2 * sum({pinball(error_expr, 'level')}), sum(abs(actual)))"

    return dict(
        zip(ensembles, errors_df.selectExpr(*map(loss_expr, ensembles)).first())
    )
