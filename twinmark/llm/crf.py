"""Linear-chain conditional random field with binary features, in numpy.

Sequences lie one after the other in one feature matrix; ``lengths`` tells
them apart. All sequences are walked together, longest first, so each step of
the chain is one array operation over the sequences that are still running.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    """``weights`` (features x states) and ``moves`` (state x next state), both log scores."""

    weights: np.ndarray
    moves: np.ndarray


def _walk(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of each sequence's first item, longest sequence first, and how many run at each step."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    running = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), "right")
    return starts, running


def _posteriors(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray):
    """Item marginals, expected moves, and the log partition over all sequences."""
    starts, running = _walk(lengths)
    top = scores.max(axis=1, keepdims=True)
    local, step = np.exp(scores - top), np.exp(moves)
    forward, scale = np.empty_like(local), np.empty(len(local))
    for t, n in enumerate(running):
        rows = starts[:n] + t
        here = local[rows] if t == 0 else (forward[rows - 1] @ step) * local[rows]
        scale[rows] = here.sum(axis=1)
        forward[rows] = here / scale[rows, None]
    back = np.ones_like(local)
    expected = np.zeros_like(moves)
    for t in range(len(running) - 1, 0, -1):
        rows = starts[: running[t]] + t
        after = local[rows] * back[rows] / scale[rows, None]
        back[rows - 1] = after @ step.T
        expected += step * (forward[rows - 1].T @ after)
    return forward * back, expected, float(np.log(scale).sum() + top.sum())


def marginals(model: ChainModel, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Forward-backward probability of every state for every item."""
    if not len(features):
        return np.zeros((0, len(model.moves)))
    return _posteriors(features @ model.weights, model.moves, lengths)[0]


def best_path(model: ChainModel, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Viterbi: the states of the likeliest path through every sequence."""
    if not len(features):
        return np.zeros(0, np.int64)
    scores = features @ model.weights
    starts, running = _walk(lengths)
    came = np.zeros(scores.shape, np.int64)
    for t, n in enumerate(running[1:], 1):
        rows = starts[:n] + t
        ways = scores[rows - 1][:, :, None] + model.moves
        came[rows] = ways.argmax(axis=1)
        scores[rows] += ways.max(axis=1)
    path = scores.argmax(axis=1)
    for t in range(len(running) - 1, 0, -1):
        rows = starts[: running[t]] + t
        path[rows - 1] = came[rows, path[rows]]
    return path


def train(
    features: np.ndarray, states: np.ndarray, lengths: np.ndarray, n_states: int, penalty: float = 1.0, rounds: int = 120
) -> ChainModel:
    """Maximum conditional likelihood with a squared penalty, by full-batch resilient propagation."""
    width = features.shape[1]
    goal = np.eye(n_states)[states]
    inner = np.ones(len(states), bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    pairs = np.flatnonzero(inner)
    seen = np.zeros((n_states, n_states))
    np.add.at(seen, (states[pairs - 1], states[pairs]), 1)
    params, steps = np.zeros((width + n_states, n_states)), np.full((width + n_states, n_states), 0.05)
    last = np.zeros_like(params)
    for _ in range(rounds):
        found, expected, _ = _posteriors(features @ params[:width], params[width:], lengths)
        slope = np.vstack([features.T @ (goal - found), seen - expected]) - penalty * params
        agree = slope * last
        steps = np.clip(steps * np.where(agree > 0, 1.2, np.where(agree < 0, 0.5, 1.0)), 1e-6, 1.0)
        slope[agree < 0] = 0
        params += np.sign(slope) * steps
        last = slope
    return ChainModel(params[:width], params[width:])
