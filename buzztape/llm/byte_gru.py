"""A bidirectional GRU for byte-level sequence labeling.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder". It uses
the softsign activation, x / (1 + |x|), which NumPy computes several times faster than tanh.
Input is a (time, batch) array of token IDs with one sequence per column.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Token ID for padding sequences. It closes the update gate, leaving the hidden state unchanged.
PADDING = 256
_CLOSED_GATE_LOGIT = -1e6

_UPDATE, _RESET, _CANDIDATE = range(3)


class DirectionWeights(NamedTuple):
    """Weights, or their gradients, for one direction of the GRU."""

    inputs: np.ndarray  # (gate, token, unit), including biases
    recurrent: np.ndarray  # (gate, unit, unit)
    outputs: np.ndarray  # (class, unit)


Network = tuple[DirectionWeights, DirectionWeights]


def init_network(num_classes: int, units: int, rng: np.random.Generator) -> Network:
    """Initialize small random weights, biasing update gates toward retaining the hidden state."""

    def init_direction() -> DirectionWeights:
        shapes = ((3, PADDING + 1, units), (3, units, units), (num_classes, units))
        weights = DirectionWeights(
            *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
        )
        weights.inputs[_UPDATE] -= np.linspace(-2, 4, units)
        weights.inputs[_UPDATE, PADDING] = _CLOSED_GATE_LOGIT
        return weights

    return init_direction(), init_direction()


def class_probabilities(network: Network, tokens: np.ndarray) -> np.ndarray:
    """Return the class probabilities at each position as a (time, class, batch) array."""
    forward, backward = network
    return _softmax(
        _forward_pass(forward, tokens) + _forward_pass(backward, tokens[::-1])[::-1]
    )


def compute_gradients(
    network: Network, tokens: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean cross-entropy loss over non-padding positions."""
    forward, backward = network
    caches: tuple[list, list] = [], []
    logits = (
        _forward_pass(forward, tokens, caches[0])
        + _forward_pass(backward, tokens[::-1], caches[1])[::-1]
    )
    logit_grads = _softmax(logits)
    logit_grads -= labels[:, None] == np.arange(logit_grads.shape[1])[:, None]
    is_text = tokens != PADDING
    logit_grads *= is_text[:, None] / max(1, is_text.sum())
    return (
        _backprop_through_time(forward, tokens, caches[0], logit_grads),
        _backprop_through_time(backward, tokens[::-1], caches[1], logit_grads[::-1]),
    )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    lr: float,
) -> None:
    """Train the network in place with Adam on `steps` batches of tokens and labels."""
    params = [param for direction in network for param in direction]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step, (tokens, labels) in zip(range(1, steps + 1), batches):
        grads = [
            grad
            for direction in compute_gradients(network, tokens, labels)
            for grad in direction
        ]
        step_lr = lr * min(1, 2 * (steps + 1 - step) / steps)
        for param, grad, (avg, avg_sq) in zip(params, grads, moments):
            avg += 0.1 * (grad - avg)
            avg_sq += 0.01 * (grad * grad - avg_sq)
            param -= (
                step_lr
                * avg
                / (1 - 0.9**step)
                / (np.sqrt(avg_sq / (1 - 0.99**step)) + 1e-8)
            )


def _forward_pass(
    weights: DirectionWeights, tokens: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Compute one direction's logits, saving activations for backpropagation to `cache` if set."""
    num_classes, units = weights.outputs.shape
    state = np.zeros((tokens.shape[1], units), weights.outputs.dtype)
    logits = np.empty((len(tokens), num_classes, tokens.shape[1]), state.dtype)
    for t, step_tokens in enumerate(tokens):
        preactivation = weights.inputs.take(step_tokens, axis=1)
        recurrent_proj = state @ weights.recurrent
        preactivation[:_CANDIDATE] += recurrent_proj[:_CANDIDATE]
        gates = _sigmoid(preactivation[:_CANDIDATE])
        gates += 1
        gates *= 0.5
        preactivation[_CANDIDATE] += gates[_RESET] * recurrent_proj[_CANDIDATE]
        candidate = _sigmoid(preactivation[_CANDIDATE])
        prev_state = state
        state = state + gates[_UPDATE] * (candidate - state)
        np.matmul(weights.outputs, state.T, out=logits[t])
        if cache is not None:
            cache.append(
                (prev_state, *gates, recurrent_proj[_CANDIDATE], candidate, state)
            )
    return logits


def _backprop_through_time(
    weights: DirectionWeights, tokens: np.ndarray, cache: list, logit_grads: np.ndarray
) -> DirectionWeights:
    prev_states, update, reset, recurrent_proj, candidate, states = map(
        np.array, zip(*cache)
    )
    # Derivatives of the new state w.r.t. each gate's pre-activation: (gate, time, batch, unit).
    d_candidate = update * (1 - np.abs(candidate)) ** 2
    d_update = (candidate - prev_states) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2
    d_reset = d_candidate * recurrent_proj * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
    d_input = np.array([d_update, d_reset, d_candidate])
    d_recurrent = np.array([d_update, d_reset, d_candidate * reset])

    state_grads = logit_grads.swapaxes(1, 2) @ weights.outputs
    recurrent_transposed = weights.recurrent.swapaxes(1, 2).copy()
    for t in range(len(tokens) - 1, 0, -1):
        state_grad = state_grads[t]
        grad_via_gates = ((d_recurrent[:, t] * state_grad) @ recurrent_transposed).sum(
            axis=0
        )
        state_grads[t - 1] += state_grad * (1 - update[t]) + grad_via_gates

    units = prev_states.shape[-1]
    flat_indices = (
        tokens[..., None].astype(np.intp) * units + np.arange(units)
    ).ravel()
    size = weights.inputs[0].size
    input_grads = [
        np.bincount(flat_indices, grad.ravel(), size) for grad in d_input * state_grads
    ]
    return DirectionWeights(
        np.reshape(input_grads, weights.inputs.shape),
        prev_states.reshape(-1, units).T
        @ (d_recurrent * state_grads).reshape(3, -1, units),
        (logit_grads @ states).sum(axis=0),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
