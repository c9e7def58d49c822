"""A linear-chain conditional random field (Lafferty et al., 2001) over sparse binary features."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

# The forward pass has converged once no message between adjacent blocks changes by more than this.
CONVERGENCE_TOLERANCE = 1e-12


class SequenceBatch(NamedTuple):
    """Concatenated word sequences, where `opens` marks the first word of each sequence.

    Word i has word type `kinds[i]`. Type k has the features `features[bounds[k]:bounds[k + 1]]` and needs at least one.
    """

    opens: np.ndarray
    kinds: np.ndarray
    features: np.ndarray
    bounds: np.ndarray


class Gradient(NamedTuple):
    """Gradient of the negative log-likelihood with respect to the weights of `features` and to the transitions."""

    features: np.ndarray
    by_weights: np.ndarray
    by_transitions: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a label sequence as the sum of `weights[feature, label]` and `transitions[label, next]` over its words."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def blank(cls, n_features: int, n_labels: int) -> Self:
        return cls(
            np.zeros((n_features, n_labels), np.float32),
            np.zeros((n_labels, n_labels), np.float32),
        )

    def marginals(
        self, batch: SequenceBatch, start_scores: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the marginal probability of each label for each word, given its whole sequence."""
        scores = self._word_scores(batch)
        scores[batch.opens] += start_scores
        return forward_backward(scores, self.transitions, batch.opens)[0]

    def marginals_in_parts(
        self,
        load_chunk: Callable[[int], SequenceBatch],
        n_chunks: int,
        start_scores: np.ndarray | float = 0.0,
    ) -> Iterator[np.ndarray]:
        """Yield the `marginals` of one sequence, holding one chunk in memory at a time. Chunks must be non-empty.

        The context on either side of a chunk reduces to one score per label. A backward pass computes the right-hand
        scores and a forward pass computes the left-hand scores, so each chunk is loaded up to twice.
        """
        transition_factors = np.exp(
            self.transitions.astype(np.float64) - self.transitions.max()
        )

        def compute_marginals(
            index: int,
            left_scores: np.ndarray | float,
            right_scores: np.ndarray | float,
        ) -> np.ndarray:
            batch = load_chunk(index)
            scores = self._word_scores(batch)
            scores[0] += left_scores
            scores[-1] += right_scores
            return forward_backward(scores, self.transitions, batch.opens)[0]

        left_scores, backward_scores = start_scores, [0.0]
        for index in range(n_chunks - 1, 0, -1):
            backward_scores.append(
                np.log(
                    transition_factors
                    @ compute_marginals(index, 0.0, backward_scores[-1])[0]
                )
            )
        for index, right_scores in enumerate(reversed(backward_scores)):
            marginals = compute_marginals(index, left_scores, right_scores)
            left_scores = np.log(
                marginals[-1] / np.exp(right_scores) @ transition_factors
            )
            yield marginals

    def gradient(self, batch: SequenceBatch, labels: np.ndarray) -> Gradient:
        """Compute the gradient as expected minus observed counts of features and transitions."""
        errors, transition_grads = forward_backward(
            self._word_scores(batch), self.transitions, batch.opens
        )
        errors[np.arange(len(labels)), labels] -= 1
        next_indices = np.flatnonzero(~batch.opens)
        np.subtract.at(
            transition_grads, (labels[next_indices - 1], labels[next_indices]), 1
        )
        type_grads = _sum_rows_by_group(errors, batch.kinds, len(batch.bounds) - 1)
        features, inverse = np.unique(batch.features, return_inverse=True)
        weight_grads = _sum_rows_by_group(
            np.repeat(type_grads, np.diff(batch.bounds), axis=0), inverse, len(features)
        )
        return Gradient(features, weight_grads, transition_grads)

    def _word_scores(self, batch: SequenceBatch) -> np.ndarray:
        type_scores = np.add.reduceat(
            self.weights.take(batch.features, axis=0), batch.bounds[:-1]
        )
        return type_scores.astype(np.float64).take(batch.kinds, axis=0)


class AdaGrad:
    """Optimiser with per-weight adaptive learning rates (Duchi et al., 2011). Each step updates `field` in place."""

    def __init__(self, start: LinearChainCRF, rate: float):
        self.field = LinearChainCRF(start.weights.copy(), start.transitions.copy())
        self._rate = rate
        self._squares = LinearChainCRF.blank(*start.weights.shape)

    def step(self, batch: SequenceBatch, labels: np.ndarray) -> None:
        features, weight_grads, transition_grads = self.field.gradient(batch, labels)
        for params, sum_squares, rows, grads in (
            (self.field.weights, self._squares.weights, features, weight_grads),
            (
                self.field.transitions,
                self._squares.transitions,
                slice(None),
                transition_grads,
            ),
        ):
            sum_squares[rows] += grads**2
            params[rows] -= self._rate * grads / np.sqrt(1 + sum_squares[rows])


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals of each word and the expected count of each transition."""
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition_factors = np.exp(transitions.astype(np.float64) - transitions.max())
    is_end = np.roll(is_start, -1)
    forward = _forward_probabilities(emissions, transition_factors, is_start)
    backward = _forward_probabilities(
        emissions[::-1], transition_factors.T, is_end[::-1]
    )[::-1]
    backward_messages = np.where(
        is_end[:, None], 1, np.roll(backward, -1, axis=0) @ transition_factors.T
    )
    forward /= (forward * backward_messages).sum(axis=1, keepdims=True)
    return forward * backward_messages, transition_factors * (
        forward[~is_end].T @ backward[~is_start]
    )


def _forward_probabilities(
    emissions: np.ndarray, transition_factors: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return the probability of each label for each word, given its sequence up to and including that word.

    To avoid a NumPy call per word, the words are split into equal-length blocks and the recursion is vectorised across
    them. Each block starts from the message its predecessor produced in the last iteration, until the messages converge.
    At least one more block converges per iteration, and two iterations usually suffice because the influence of the
    initial state decays quickly.
    """
    n_words, n_labels = emissions.shape
    block_size = math.isqrt(n_words) + 1
    padding = -n_words % block_size
    emissions = np.pad(emissions, ((0, padding), (0, 0)), constant_values=1).reshape(
        -1, block_size, n_labels
    )
    emissions = emissions.transpose(1, 2, 0).copy()
    is_start = np.pad(is_start, (0, padding)).reshape(-1, block_size).T.copy()
    probs = np.empty_like(emissions)
    boundary_messages = np.ones(emissions.shape[1:])
    while True:
        messages = previous_messages = boundary_messages
        for step in range(block_size):
            joint = np.where(is_start[step], 1, messages) * emissions[step]
            messages = transition_factors.T @ np.divide(
                joint, joint.sum(axis=0), out=probs[step]
            )
        boundary_messages = np.roll(messages, 1, axis=1)
        if not (
            np.abs(boundary_messages - previous_messages) > CONVERGENCE_TOLERANCE
        ).any():
            return probs.transpose(2, 0, 1).reshape(-1, n_labels)[:n_words]


def _sum_rows_by_group(
    rows: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack([np.bincount(groups, column, n_groups) for column in rows.T])
