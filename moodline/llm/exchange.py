"""Exchange algorithm for word clustering (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998).

In addition to the ``n`` word classes there are two fixed states: ``n`` for words with no class,
and ``n + 1`` for the text boundary.
"""

from __future__ import annotations

import numpy as np


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of a class bigram model's training log-likelihood."""
    return float(
        _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()
    )


def class_transitions(
    bigrams: np.ndarray, states: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into a matrix of state transition counts."""
    membership = np.eye(n_classes + 2)[states]
    return membership.T @ bigrams @ membership


def run_exchange_clustering(
    bigrams: np.ndarray, n_classes: int, max_iterations: int = 20
) -> np.ndarray:
    """Greedily move each word to the class with the highest likelihood gain.

    Stops on convergence or after ``max_iterations`` passes. ``bigrams`` holds word bigram counts,
    ordered by descending word frequency. Its last two rows and columns are the fixed states.
    Returns the state assigned to each row.
    """
    bigrams = bigrams.astype(np.float64)
    n_words = len(bigrams) - 2
    n_states = n_classes + 2
    states = np.append(np.arange(n_words) % n_classes, [n_classes, n_classes + 1])
    transitions = class_transitions(bigrams, states, n_classes)
    word_counts = bigrams.sum(axis=1)
    class_counts = transitions.sum(axis=1)

    for _ in range(max_iterations):
        previous_states = states.copy()
        for word in range(n_words):
            old_class = states[word]
            self_loops = bigrams[word, word]
            count = word_counts[word]
            incoming = np.bincount(states, bigrams[:, word], n_states)
            outgoing = np.bincount(states, bigrams[word], n_states)
            incoming[old_class] -= self_loops
            outgoing[old_class] -= self_loops

            _add_word(transitions, old_class, -incoming, -outgoing, -self_loops)
            class_counts[old_class] -= count
            gains = _likelihood_gains(
                transitions, incoming, outgoing, self_loops
            ) - 2 * _x_log_x_delta(class_counts, count)
            best = np.argmax(gains[:n_classes])
            states[word] = new_class = (
                best if gains[best] > gains[old_class] + 1e-6 * count else old_class
            )
            _add_word(transitions, new_class, incoming, outgoing, self_loops)
            class_counts[new_class] += count
        if np.array_equal(states, previous_states):
            break
    return states


def _add_word(
    counts: np.ndarray,
    state: int,
    incoming: np.ndarray,
    outgoing: np.ndarray,
    self_loops: float,
) -> None:
    counts[:, state] += incoming
    counts[state] += outgoing
    counts[state, state] += self_loops


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _likelihood_gains(
    counts: np.ndarray, incoming: np.ndarray, outgoing: np.ndarray, self_loops: float
) -> np.ndarray:
    """Return the gain in the log-likelihood's bigram term from adding the word to each state."""
    left = np.flatnonzero(incoming)
    right = np.flatnonzero(outgoing)
    diagonal = np.diagonal(counts)
    in_gains = _x_log_x_delta(counts[left], incoming[left, None]).sum(
        axis=0
    ) - _x_log_x_delta(diagonal, incoming)
    out_gains = _x_log_x_delta(counts[:, right], outgoing[right]).sum(
        axis=1
    ) - _x_log_x_delta(diagonal, outgoing)
    return (
        in_gains
        + out_gains
        + _x_log_x_delta(diagonal, incoming + outgoing + self_loops)
    )


def gains_per_neighbour(transitions: np.ndarray) -> np.ndarray:
    """Return the linearized exchange gain, valid when a word's count is small relative to a class's.

    The matrix has one row per preceding state, then one row per following state, and one column
    per class. Multiply a word's neighbour counts by this matrix to get its gains.
    """
    n_classes = len(transitions) - 2
    neighbour_counts = np.vstack([transitions, transitions.T])[:, :n_classes] + 0.5
    return np.log(neighbour_counts / neighbour_counts.sum(axis=0))
