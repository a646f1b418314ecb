"""NumPy forward and backward passes for a bidirectional GRU (Cho et al., 2014) with attention pooling.

The batch of windows is the last array axis, and both directions share the same batched matrix multiplications.
Each time step is therefore a few operations on long contiguous rows, which stay in the CPU cache.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np


class BiGru(NamedTuple):
    """Model parameters. The GRU weights have one matrix per direction, with rows ordered as update gate,
    reset gate, candidate state."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Self:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        return cls(
            from_input=init_weights(2, 3 * n_hidden, n_inputs),
            from_state=init_weights(2, 3 * n_hidden, n_hidden),
            gate_bias=np.zeros((2, 3 * n_hidden, 1), np.float32),
            attention=init_weights(2 * n_hidden),
            readout=init_weights(2 * n_hidden),
            bias=np.zeros(1, np.float32),
        )

    def logits(self, inputs: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
        """Return one logit per window. ``inputs`` is (step, feature, window); ``valid_mask`` is false for padding."""
        states = self._states(
            _stack_directions(inputs),
            _stack_directions(valid_mask[:, None]).astype(inputs.dtype),
        )
        return self._pooled(_concat_directions(states), valid_mask)[0]

    def traced(
        self, inputs: np.ndarray, valid_mask: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Return the logits and a backward function that maps logit gradients to parameter and input gradients."""
        sequences = _stack_directions(inputs)
        masks = _stack_directions(valid_mask[:, None]).astype(inputs.dtype)
        cache = []
        states = _concat_directions(self._states(sequences, masks, cache))
        logits, attn_weights, step_logits = self._pooled(states, valid_mask)

        def backward(grad_logits: np.ndarray) -> tuple[BiGru, np.ndarray]:
            grad_step_logits = attn_weights * grad_logits
            grad_attn_scores = grad_step_logits * (step_logits - (logits - self.bias))
            grad_states = (
                self.readout[:, None] * grad_step_logits[:, None]
                + self.attention[:, None] * grad_attn_scores[:, None]
            )
            grad_input_proj, grad_hidden_proj = self._unrolled(
                _split_directions(grad_states), masks, cache
            )
            grad_sequences = self.from_input.mT @ grad_input_proj
            grad_params = BiGru(
                from_input=(grad_input_proj @ sequences.mT).sum(axis=0),
                from_state=(
                    grad_hidden_proj @ np.stack([step[0] for step in cache]).mT
                ).sum(axis=0),
                gate_bias=grad_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
                attention=np.einsum("thw,tw->h", states, grad_attn_scores),
                readout=np.einsum("thw,tw->h", states, grad_step_logits),
                bias=grad_logits.sum(keepdims=True),
            )
            return grad_params, grad_sequences[:, 0] + grad_sequences[::-1, 1]

        return logits, backward

    def _states(
        self, sequences: np.ndarray, masks: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Compute the hidden state after each step in both directions. Padding leaves the state unchanged."""
        n_hidden = self.from_state.shape[-1]
        states = np.empty(
            (len(sequences), 2, n_hidden, sequences.shape[-1]), sequences.dtype
        )
        state = np.zeros(states.shape[1:], states.dtype)
        for step, (step_input, mask) in enumerate(zip(sequences, masks)):
            input_proj = self.from_input @ step_input
            hidden_proj = self.from_state @ state
            input_proj += self.gate_bias
            gates = _sigmoid_in_place(
                input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden]
            )
            update = gates[:, :n_hidden]
            reset = gates[:, n_hidden:]
            recurrent_term = hidden_proj[:, 2 * n_hidden :]
            candidate = np.tanh(input_proj[:, 2 * n_hidden :] + reset * recurrent_term)
            if cache is not None:
                cache.append((state, update, reset, recurrent_term, candidate))
            state = np.add(state, (candidate - state) * update * mask, out=states[step])
        return states

    def _pooled(
        self, states: np.ndarray, valid_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply attention pooling and return the pooled logits, attention weights and per-step logits."""
        attn_scores, step_logits = (
            np.stack([self.attention, self.readout]) @ states
        ).swapaxes(0, 1)
        attn_scores = np.where(valid_mask, attn_scores, -np.inf)
        attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
        attn_weights /= attn_weights.sum(axis=0)
        return (
            (attn_weights * step_logits).sum(axis=0) + self.bias,
            attn_weights,
            step_logits,
        )

    def _unrolled(
        self, grad_states: np.ndarray, masks: np.ndarray, cache: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return the gradients of each step's input and hidden projections."""
        prev_state, update, reset, recurrent_term, candidate = (
            np.stack(values) for values in zip(*cache)
        )
        carry_gate = 1 - update * masks
        d_candidate = update * masks * (1 - candidate * candidate)
        d_gates = [
            (candidate - prev_state) * update * masks * carry_gate,
            d_candidate * recurrent_term * reset * (1 - reset),
        ]
        d_input_proj, d_hidden_proj = (
            np.stack([*d_gates, last], axis=2)
            for last in (d_candidate, d_candidate * reset)
        )

        shape = (2, -1, grad_states.shape[-1])
        hidden_weights_t = np.ascontiguousarray(self.from_state.mT)
        grad_carry = 0
        for step in reversed(range(len(cache))):
            grad_states[step] += grad_carry
            d_hidden_proj[step] *= grad_states[step, :, None]
            grad_carry = grad_states[step] * carry_gate[
                step
            ] + hidden_weights_t @ d_hidden_proj[step].reshape(shape)
        return (d_input_proj * grad_states[:, :, None]).reshape(
            len(cache), *shape
        ), d_hidden_proj.reshape(len(cache), *shape)


def _stack_directions(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _concat_directions(states: np.ndarray) -> np.ndarray:
    """Concatenate the forward and backward hidden states of each token."""
    return np.concatenate([states[:, 0], states[::-1, 1]], axis=1)


def _split_directions(concatenated: np.ndarray) -> np.ndarray:
    forward, backward = np.split(concatenated, 2, axis=1)
    return np.stack([forward, backward[::-1]], axis=1)


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place, using ``tanh`` to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values
