"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) on batches of sequences."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from gridweek.llm.support.descent import minimize
from gridweek.llm.support.ragged import Ragged, lengths_to_offsets, ranges

# Number of tokens on each side whose features contribute to a token's label.
CONTEXT_RADIUS = 2


class PackedSequences:
    """Token sequences packed in time-major order, longest first, so each time step is one vectorized operation.

    Each token is a row index into ``features``, which holds feature ids. Feature 0 is reserved for unknown
    features and for padding beyond the ends of a sequence.
    """

    def __init__(self, tokens: Ragged, features: np.ndarray):
        lengths = tokens.lengths
        self.widths = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        sequence_idx = np.argsort(-lengths, kind="stable")[ranges(0, self.widths)]
        self.order = tokens.offsets[sequence_idx] + np.repeat(
            np.arange(len(self.widths)), self.widths
        )
        self.features = np.vstack(
            [features, np.zeros((1, features.shape[1]), features.dtype)]
        )
        padded = np.full(
            len(tokens.values) + CONTEXT_RADIUS * (len(tokens) + 1), len(features)
        )
        positions = self.order + CONTEXT_RADIUS * (sequence_idx + 1)
        padded[positions] = tokens.values[self.order]
        self.neighbours = [
            padded[positions + shift]
            for shift in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
        ]

    @property
    def first(self) -> slice:
        """The slice that selects the first token of every sequence."""
        return slice(0, self.widths[:1].sum())

    def moves(self) -> list[tuple[slice, slice]]:
        """Return a pair of slices per time step: the tokens that have a successor, and those successors."""
        starts = lengths_to_offsets(self.widths).tolist()
        steps = zip(starts, starts[1:], self.widths[1:].tolist())
        return [
            (slice(prev_start, prev_start + width), slice(start, start + width))
            for prev_start, start, width in steps
        ]


@dataclass(frozen=True)
class Crf:
    """CRF weights: emission (context position, feature, label), transition (label, next label) and start (label)."""

    emission: np.ndarray
    transition: np.ndarray
    start: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: PackedSequences,
        labels: np.ndarray,
        n_labels: int,
        penalty: float,
        max_steps: int,
    ) -> Self:
        """Maximize the likelihood of the per-token ``labels`` with L2 regularization of strength ``penalty``."""
        emission_shape = (
            len(sequences.neighbours),
            sequences.features.max() + 1,
            n_labels,
        )
        targets = np.eye(n_labels)[labels[sequences.order]]

        def build_model(weights: np.ndarray) -> Self:
            start, transition, emission = np.split(
                weights, [n_labels, n_labels * (n_labels + 1)]
            )
            return cls(
                emission.reshape(emission_shape),
                transition.reshape(n_labels, n_labels),
                start,
            )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(weights).loss_and_gradient(sequences, targets)
            return (
                loss + penalty / 2 * (weights @ weights),
                gradient + penalty * weights,
            )

        return build_model(
            minimize(
                objective,
                n_labels * (n_labels + 1) + np.prod(emission_shape),
                max_steps,
                tolerance=1e-4,
            )
        )

    def decode(self, sequences: PackedSequences) -> np.ndarray:
        """Return each token's label on the most likely path, using the Viterbi algorithm."""
        path_scores = np.ascontiguousarray(self.token_scores(sequences, np.float32).T)
        transition = self.transition.astype(np.float32)
        steps = sequences.moves()
        for prev, curr in steps:
            path_scores[:, curr] += (
                path_scores[:, None, prev] + transition[:, :, None]
            ).max(axis=0)
            path_scores[:, curr] -= path_scores[0, curr]
        path = path_scores.argmax(axis=0)
        for prev, curr in reversed(steps):
            path[prev] = (path_scores[:, prev] + transition[:, path[curr]]).argmax(
                axis=0
            )
        labels = np.empty_like(path)
        labels[sequences.order] = path
        return labels

    def token_scores(
        self, sequences: PackedSequences, dtype: type = np.float64
    ) -> np.ndarray:
        """Return each token's score for each label, in packed order."""
        scores = np.zeros((len(sequences.order), len(self.start)), dtype)
        for weights, tokens in zip(self.emission, sequences.neighbours):
            scores += (
                weights[sequences.features]
                .sum(axis=1, dtype=dtype)
                .take(tokens, axis=0)
            )
        scores[sequences.first] += self.start
        return scores

    def loss_and_gradient(
        self, sequences: PackedSequences, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood of one-hot ``targets`` and its gradient, using forward-backward."""
        scores = self.token_scores(sequences)
        steps = sequences.moves()
        scores -= scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores)
        exp_transition = np.exp(self.transition)
        forward = exp_scores.copy()
        scales = exp_scores.sum(axis=1, keepdims=True)
        forward /= scales
        for prev, curr in steps:
            unnormalized = (forward[prev] @ exp_transition) * exp_scores[curr]
            scales[curr] = unnormalized.sum(axis=1, keepdims=True)
            forward[curr] = unnormalized / scales[curr]

        backward = np.ones_like(forward)
        expected = np.zeros_like(exp_transition)
        observed = np.zeros_like(exp_transition)
        for prev, curr in reversed(steps):
            message = backward[curr] * exp_scores[curr] / scales[curr]
            backward[prev] = message @ exp_transition.T
            expected += exp_transition * (forward[prev].T @ message)
            observed += targets[prev].T @ targets[curr]

        residuals = forward * backward - targets
        emission_grad = np.zeros_like(self.emission)
        for gradient, tokens in zip(emission_grad, sequences.neighbours):
            for label, column in enumerate(residuals.T):
                token_grad = np.repeat(
                    np.bincount(tokens, column, len(sequences.features)),
                    sequences.features.shape[1],
                )
                gradient[:, label] = np.bincount(
                    sequences.features.reshape(-1), token_grad, len(gradient)
                )
        emission_grad[:, 0] = 0
        loss = (
            np.log(scales).sum()
            - (scores * targets).sum()
            - (self.transition * observed).sum()
        )
        return loss, np.concatenate(
            [
                residuals[sequences.first].sum(axis=0),
                expected - observed,
                emission_grad,
            ],
            axis=None,
        )
