"""Batched forward-backward and Viterbi algorithms for a hidden Markov model.

`emissions` has one row per token, with the sequences concatenated, and one column per state.
`transitions` has an extra final row and column for the sequence boundary state. Sequences must be
non-empty and probabilities must be non-zero.

Internally, tokens are packed in time-major order, so each time step works on contiguous memory.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

# For time steps with at most this many tokens, Viterbi skips pruning and compares all state pairs.
FEW_TOKENS = 16

# Pruning tolerance, which allows for floating-point error in the log scores.
ROUNDING = 1e-6


class Posteriors:
    """Per-token posterior probabilities (`states`) and per-sequence `log_likelihood`."""

    def __init__(
        self, transitions: np.ndarray, emissions: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._moves = transitions[:-1, :-1].copy()
        self._lengths = lengths
        self._steps = packed = _PackedSequences(lengths)
        weighted_beta = packed.weights(transitions, emissions)
        ones = np.ones(len(self._moves))
        alpha = np.empty_like(weighted_beta)
        scale = np.empty(len(weighted_beta))
        scale[packed.first] = weighted_beta[packed.first] @ ones
        weighted_beta[packed.first] /= scale[packed.first, None]
        alpha[packed.first] = weighted_beta[packed.first]
        for prev, curr in packed.links:
            predicted = np.matmul(alpha[prev], self._moves, out=alpha[curr])
            weighted_beta[curr] *= (
                1
                / np.einsum(
                    "ij,ij->i", predicted, weighted_beta[curr], out=scale[curr]
                )[:, None]
            )
            predicted *= weighted_beta[curr]
        posteriors = alpha.copy()
        transitions_t = self._moves.T.copy()
        for prev, curr in reversed(packed.links):
            beta = weighted_beta[curr] @ transitions_t
            weighted_beta[prev] *= beta
            posteriors[prev] *= beta
        self._forward = alpha
        self._onward = weighted_beta
        self._states = posteriors
        self.log_likelihood = np.add.reduceat(
            np.log(scale)[packed.places], _sequence_bounds(lengths)[0]
        )

    @property
    def states(self) -> np.ndarray:
        """State posteriors with one row per token, in the same order as the emissions."""
        return self._states.take(self._steps.places, axis=0)

    def count_states(
        self, counts: np.ndarray, row_indices: np.ndarray, weights: np.ndarray
    ) -> None:
        """Add each token's posteriors, scaled by its sequence weight, to its row of `counts`."""
        scatter_rows(
            np.add,
            counts,
            row_indices[self._steps.tokens],
            self._states * self._each(weights),
        )

    def transition_counts(self, weights: np.ndarray) -> np.ndarray:
        """Return the expected transition counts, weighted per sequence."""
        first_indices, last_indices = (
            self._steps.places[indices] for indices in _sequence_bounds(self._lengths)
        )
        token_weights = self._each(weights)
        pair_sums = np.zeros_like(self._moves)
        for prev, curr in self._steps.links:
            pair_sums += self._forward[prev].T @ (
                self._onward[curr] * token_weights[curr]
            )
        counts = np.pad(self._moves * pair_sums, (0, 1))
        counts[-1, :-1] = weights @ self._states[first_indices]
        counts[:-1, -1] = weights @ self._states[last_indices]
        return counts

    def _each(self, weights: np.ndarray) -> np.ndarray:
        return np.repeat(weights, self._lengths)[self._steps.tokens, None]


def best_states(
    transitions: np.ndarray, emissions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each token's state on the most likely (Viterbi) path through its sequence."""
    log_transitions = np.log(transitions[:-1, :-1])
    packed = _PackedSequences(lengths)
    scores = packed.weights(transitions, emissions)
    np.log(scores, out=scores)
    max_gains = (log_transitions - log_transitions[:, None]).max(axis=2) + ROUNDING
    np.fill_diagonal(max_gains, -np.inf)
    for prev, curr in packed.links:
        scores[curr] += _viterbi_step(scores[prev], log_transitions, max_gains)
    states = scores.argmax(axis=1)
    log_transitions_t = log_transitions.T.copy()
    for prev, curr in reversed(packed.links):
        states[prev] = (
            scores[prev] + log_transitions_t.take(states[curr], axis=0)
        ).argmax(axis=1)
    return states[packed.places]


def scatter_rows(
    ufunc: np.ufunc, target: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Apply `ufunc.at(target, row_indices, values)` to a contiguous 2-D float array.

    NumPy's fast path requires 1-D arrays and its built-in float dtype, not an unpickled copy of it.
    """
    flat_indices = row_indices[:, None] * target.shape[1] + np.arange(target.shape[1])
    ufunc.at(
        target.ravel().view(float), flat_indices.ravel(), values.ravel().view(float)
    )


def stationary_distribution(transitions: np.ndarray) -> np.ndarray:
    """Return the long-run frequency of each state, including the boundary state."""
    coefficients = transitions.T - np.eye(len(transitions)) + 1
    return np.linalg.solve(coefficients, np.ones(len(transitions)))


def _sequence_bounds(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    stops = np.cumsum(lengths)
    return stops - lengths, stops - 1


def _viterbi_step(
    scores: np.ndarray, log_transitions: np.ndarray, max_gains: np.ndarray
) -> np.ndarray:
    """For each row of `scores`, return the best score of each state after one more transition.

    `max_gains[a, b]` is the most that state b can gain on state a in one transition. A state that
    trails the best state by more than that is on no optimal path, so it can be safely pruned.
    """
    if len(scores) <= FEW_TOKENS:
        return (scores[:, :, None] + log_transitions).max(axis=1)
    top_states = scores.argmax(axis=1)
    top_scores = scores[np.arange(len(scores)), top_states, None]
    next_scores = top_scores + log_transitions.take(top_states, axis=0)
    candidates = np.flatnonzero(
        scores + max_gains.take(top_states, axis=0) >= top_scores
    )
    row_indices, states = np.divmod(candidates, len(log_transitions))
    candidate_scores = scores.take(candidates)[:, None] + log_transitions.take(
        states, axis=0
    )
    scatter_rows(np.maximum, next_scores, row_indices, candidate_scores)
    return next_scores


class _PackedSequences:
    """Time-major layout of variable-length sequences, sorted by descending length.

    `places` maps original token indices to packed indices, and `tokens` is its inverse. `first` is
    the slice of the first time step. `links` has (predecessor, current) slices for each later step.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        self._firsts, self._lasts = _sequence_bounds(lengths)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        offsets = np.concatenate([[0], np.cumsum(batch_sizes)])
        indices = np.arange(lengths.sum())
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self.places = offsets[indices - np.repeat(self._firsts, lengths)] + np.repeat(
            ranks, lengths
        )
        self.tokens = np.empty_like(indices)
        self.tokens[self.places] = indices
        steps = [slice(*bounds) for bounds in pairwise(offsets.tolist())]
        self.first = steps[0]
        self.links = [
            (slice(prev.start, prev.start + curr.stop - curr.start), curr)
            for prev, curr in pairwise(steps)
        ]

    def weights(self, transitions: np.ndarray, emissions: np.ndarray) -> np.ndarray:
        """Return the emissions in packed order, with start and end probabilities multiplied in."""
        weights = emissions.take(self.tokens, axis=0)
        weights[self.first] *= transitions[-1, :-1]
        weights[self.places[self._lasts]] *= transitions[:-1, -1]
        return weights
