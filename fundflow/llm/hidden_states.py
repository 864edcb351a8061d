"""A hidden Markov model over word classes: expected counts and exact likelihoods, on NumPy arrays.

Sequences are worked on together, one position at a time, longest first, so
that the sequences still going on are always the first ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


#: Sequences and tokens worked on together, at most.
SEQUENCES, TOKENS = 1024, 1 << 19


@dataclass
class Model:
    """Probabilities of the first state, of the next state, and of each class (rows) in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def initial(cls, states: int, mass: np.ndarray, seed: int = 1) -> Model:
        """States that last, each with its own disturbance of the classes' shares ``mass``."""
        emit = mass[:, None] * np.exp(0.5 * np.random.default_rng(seed).standard_normal((len(mass), states)))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=0))

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int, mass: np.ndarray, weight: float = 100.0) -> Model:
        """The most likely model for expected counts, with the classes' shares as ``weight`` further tokens per state."""
        start, move, emit = np.split(counts, [states, states + states**2])
        start, move = start + 1, move.reshape(states, states) + 1
        emit = emit.reshape(-1, states) + weight * mass[:, None]
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _ordered(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences by falling length, and how many have a token at each position."""
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max()) if len(lengths) else 0
    return order, np.searchsorted(-lengths[order], -np.arange(longest), "left")


def log_likelihoods(classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, model: Model) -> np.ndarray:
    """Base-10 logarithm of each whole sequence's probability, by the scaled forward recursion."""
    order, going = _ordered(lengths)
    at, total = starts[order], np.zeros(len(order))
    ahead = np.broadcast_to(model.start, (len(order), len(model.start)))
    for t, n in enumerate(going):
        ahead = (ahead[:n] @ model.move if t else ahead[:n]) * model.emit[classes[at[:n] + t]]
        scale = ahead.sum(axis=1)
        ahead /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.zeros(len(order))
    out[order] = total
    return out


def _by_position(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens ordered by their position: all first ones, then all second ones, longest sequences first.

    Returns where each token is, where each position's tokens start in this
    order, and how many they are.
    """
    order, going = _ordered(lengths)
    first = np.cumsum(going) - going
    position = np.repeat(np.arange(len(going)), going)
    return starts[order][np.arange(len(position)) - first[position]] + position, first, going


def _group_counts(classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, model: Model, into: list[np.ndarray]) -> None:
    """Add the expected counts of a few sequences. Every step reads and writes one stretch of each array."""
    places, first, going = _by_position(starts, lengths)
    classes = classes[places]
    move = model.move.astype(np.float32)
    # A row for each state, so that every operation runs along the tokens.
    emit = np.take(np.ascontiguousarray(model.emit.T, np.float32), classes, axis=1)
    ahead, behind, scale = np.empty_like(emit), np.ones_like(emit), np.empty(len(classes), np.float32)
    now = np.repeat(model.start.astype(np.float32)[:, None], len(starts), axis=1)
    for t, (at, n) in enumerate(zip(first, going)):
        here = slice(at, at + n)
        now = (move.T @ now[:, :n] if t else now) * emit[:, here]
        np.sum(now, axis=0, out=scale[here])
        now /= scale[here]
        ahead[:, here] = now
    # From here on, ``emit`` holds what each token and all after it say about its state.
    emit /= scale
    for t in range(len(going) - 1, 0, -1):
        here = slice(first[t], first[t] + going[t])
        emit[:, here] *= behind[:, here]
        behind[:, first[t - 1] : first[t - 1] + going[t]] = move @ emit[:, here]
    earlier = np.arange(going[0], len(classes)) - np.repeat(going[:-1], going[1:])
    into[1] += np.take(ahead, earlier, axis=1) @ emit[:, going[0] :].T * model.move
    ahead *= behind
    ahead /= ahead.sum(axis=0)
    into[0] += ahead[:, : going[0]].sum(axis=1, dtype=np.float64)
    for state, share in enumerate(ahead):
        into[2][:, state] += np.bincount(classes, share, len(into[2]))


def expected_counts(classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, model: Model) -> np.ndarray:
    """Expected counts of first states, moves and classes per state (Baum-Welch), flat in this order.

    Sequences of similar length are worked on together, so that few steps have
    few sequences left, and memory is bounded by :data:`TOKENS` or one sequence.
    """
    counts = [np.zeros(len(model.start)), np.zeros(model.move.shape), np.zeros(model.emit.shape)]
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    ends, at = np.cumsum(lengths[order]), 0
    while at < len(order):
        room = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TOKENS, "right"))
        some = order[at : max(at + 1, min(room, at + SEQUENCES))]
        _group_counts(classes, starts[some], lengths[some], model, counts)
        at += len(some)
    return np.concatenate([c.ravel() for c in counts])
