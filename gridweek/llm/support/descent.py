"""Limited-memory BFGS for the small convex models that are fitted on bounded samples."""

import logging
from collections import deque
from collections.abc import Callable

import numpy as np

logger = logging.getLogger(__name__)

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_steps: int,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize ``objective``, starting from zero, until the relative decrease in loss is at most ``tolerance``.

    ``objective`` returns the loss and its gradient. Logs a warning if ``max_steps`` is reached before convergence.
    """
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_compute_lbfgs_direction(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while (
            not new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step)
            and step.any()
        ):
            step /= 2
            new_loss, new_gradient = objective(params + step)
        if loss - new_loss <= tolerance * abs(loss):
            return params + step
        history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    logger.warning("The fit has not converged after %d steps", max_steps)
    return params


def _compute_lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
