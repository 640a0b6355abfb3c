"""A linear-chain conditional random field (CRF) over words, vectorized across sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from seatgauge.llm.text import lengths_to_offsets, offsets_to_segment_ids, places

# Labels scoring this far below a word's best label are negligible. Clipping here prevents float32 underflow.
MIN_LOG_POTENTIAL = -25.0
LEARNING_RATE = 0.25
TRANSITION_LEARNING_RATE = 0.6
WEIGHT_PENALTY = 1.0
# Long sequences run in blocks of this many words, whose boundary messages must agree within this relative tolerance.
BLOCK_WORDS = 128
MESSAGE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse binary matrix in COO format over a vocabulary of size ``words``: ``word[i]`` has ``feature[i]``."""

    word: np.ndarray
    feature: np.ndarray
    words: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's score for each label, given one row of weights per label."""
        return np.stack(
            [np.bincount(self.word, row[self.feature], self.words) for row in weights],
            axis=1,
        )

    def totals(self, word_values: np.ndarray, num_features: int) -> np.ndarray:
        """Sum ``word_values``, which has one row per label, over the words that have each feature."""
        return np.stack(
            [
                np.bincount(self.feature, row[self.word], num_features)
                for row in word_values
            ]
        )


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: one row of feature ``weights`` per label, and scores for label-to-label ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, features: SparseFeatures, word_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probability of each label at each position, given its whole sequence.

        ``word_ids`` holds the vocabulary index at each position, and ``offsets`` marks the sequence boundaries.
        """
        emissions = _potentials(features.scores(self.weights))
        forward, backward, packed_idx = _forward_backward(
            emissions, np.exp(self.transitions), word_ids, offsets
        )
        forward *= backward
        return _normalise(forward).take(packed_idx, axis=0)

    def message_before(
        self, features: SparseFeatures, word_ids: np.ndarray, backward_in: np.ndarray
    ) -> np.ndarray:
        """Return the outgoing backward message for a segment of a long sequence, given the one entering at its end."""
        emissions = _potentials(features.scores(self.weights))[word_ids]
        return _propagate_messages(
            emissions[::-1], np.exp(self.transitions).T, backward_in
        )[-1].copy()

    def segment_marginals(
        self,
        features: SparseFeatures,
        word_ids: np.ndarray,
        forward_in: np.ndarray,
        backward_in: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a segment's ``marginals`` and outgoing forward message, given the incoming messages at both ends."""
        emissions = _potentials(features.scores(self.weights))[word_ids]
        exp_transitions = np.exp(self.transitions)
        forward = _propagate_messages(emissions, exp_transitions, forward_in)
        backward = _propagate_messages(emissions[::-1], exp_transitions.T, backward_in)
        return _normalise(forward[:-1] * emissions * backward[:-1][::-1]), forward[-1]


def fit_chain_model(
    features: SparseFeatures,
    word_ids: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    num_classes: int,
    epochs: int,
) -> tuple[np.ndarray, ChainModel]:
    """Maximise the L2-penalised likelihood of ``labels`` with AdaGrad. Return the observed feature ids and the model."""
    feature_ids, dense_ids = np.unique(features.feature, return_inverse=True)
    features = SparseFeatures(features.word, dense_ids, features.words)
    one_hot = np.eye(num_classes, dtype=np.float32)[labels]
    next_pos = np.flatnonzero(places(offsets))
    transition_counts = one_hot[next_pos - 1].T @ one_hot[next_pos]

    weights = np.zeros((num_classes, len(feature_ids)))
    transitions = np.zeros((num_classes, num_classes))
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    for _ in range(epochs):
        emissions = _potentials(features.scores(weights))
        exp_transitions = np.exp(transitions)
        forward, backward, packed_idx = _forward_backward(
            emissions, exp_transitions, word_ids, offsets
        )
        residuals = one_hot - _normalise(forward * backward)[packed_idx]
        word_residuals = np.stack(
            [np.bincount(word_ids, column, features.words) for column in residuals.T]
        )
        weight_grad = (
            features.totals(word_residuals, len(feature_ids)) - WEIGHT_PENALTY * weights
        )
        prev_msg = forward[packed_idx[next_pos - 1]]
        next_msg = emissions[word_ids[next_pos]] * backward[packed_idx[next_pos]]
        transition_grad = transition_counts - exp_transitions * (
            prev_msg.T
            @ (
                next_msg
                / ((prev_msg @ exp_transitions) * next_msg).sum(axis=1, keepdims=True)
            )
        )

        weight_accumulator += weight_grad**2
        transition_accumulator += transition_grad**2
        weights += LEARNING_RATE * weight_grad / np.sqrt(weight_accumulator)
        transitions += (
            TRANSITION_LEARNING_RATE * transition_grad / np.sqrt(transition_accumulator)
        )
    return feature_ids, ChainModel(weights, transitions)


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), MIN_LOG_POTENTIAL),
        dtype=np.float32,
    )


def _normalise(rows: np.ndarray) -> np.ndarray:
    rows /= rows @ np.ones((rows.shape[1], 1), rows.dtype)
    return rows


def _propagate_messages(
    emissions: np.ndarray, exp_transitions: np.ndarray, initial_message: np.ndarray
) -> np.ndarray:
    """Return the scaled incoming message at each position of one sequence, followed by the final outgoing message.

    All blocks advance in parallel from an initial guess. A block is recomputed if its guess differs from the previous
    block's output. At least one more block converges per iteration, and usually all do, because the influence of the
    initial message decays quickly.
    """
    num_blocks = len(emissions) // BLOCK_WORDS + 1
    num_classes = len(exp_transitions)
    block_emissions = np.resize(
        emissions if len(emissions) else initial_message,
        (num_blocks, BLOCK_WORDS, num_classes),
    )
    messages = np.ones((num_blocks, BLOCK_WORDS + 1, num_classes), np.float32)
    messages[0, 0], exp_transitions, pending = (
        initial_message,
        exp_transitions.astype(np.float32),
        np.arange(num_blocks),
    )
    while len(pending):
        for step in range(BLOCK_WORDS):
            messages[pending, step + 1] = _normalise(
                (messages[pending, step] * block_emissions[pending, step])
                @ exp_transitions
            )
        converged = np.isclose(
            messages[1:, 0],
            messages[:-1, -1],
            rtol=MESSAGE_TOLERANCE,
            atol=0,
            equal_nan=True,
        ).all(axis=1)
        pending = 1 + np.flatnonzero(~converged)
        messages[pending, 0] = messages[pending - 1, -1]
    return messages[:, :-1].reshape(-1, num_classes)[: len(emissions) + 1]


def _forward_backward(
    emissions: np.ndarray,
    exp_transitions: np.ndarray,
    word_ids: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the scaled forward and backward messages, and each position's row index into them.

    Rows are packed by time step, longest sequence first, so one matrix product advances all active sequences.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    packed_idx = (
        step_offsets[places(offsets)]
        + np.argsort(np.argsort(-lengths, kind="stable"))[
            offsets_to_segment_ids(offsets)
        ]
    )
    packed_word_ids = np.empty_like(word_ids)
    packed_word_ids[packed_idx] = word_ids
    emissions = emissions.take(packed_word_ids, axis=0)
    exp_transitions = exp_transitions.astype(np.float32)
    ones = np.ones_like(exp_transitions)
    steps = [
        (slice(prev_start, prev_start + batch_size), slice(start, start + batch_size))
        for prev_start, start, batch_size in zip(
            step_offsets.tolist(), step_offsets[1:].tolist(), batch_sizes[1:].tolist()
        )
    ]

    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for previous, current in steps:
        message = forward[previous].dot(exp_transitions) * emissions[current]
        np.divide(message, message.dot(ones), out=forward[current])
    for previous, current in reversed(steps):
        message = (emissions[current] * backward[current]).dot(exp_transitions.T)
        np.divide(message, message.dot(ones), out=backward[previous])
    return forward, backward, packed_idx
