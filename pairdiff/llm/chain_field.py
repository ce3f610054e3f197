"""Linear-chain conditional random fields with two labels, computed in NumPy.

Many sequences are laid end to end; a flag marks each one's first element,
whose label doesn't depend on the element before.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np


def first_of_each(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Flags for sequences of these sizes laid end to end: true where one starts."""
    sizes = np.asarray(sizes, dtype=np.int64)
    starts = np.zeros(int(sizes.sum()), dtype=bool)
    starts[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    return starts


def marginals(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Exact probability of label 1 for each element, by the forward-backward algorithm.

    ``scores`` are log-odds from an element's own features.  The chain is cut
    into equal rows: each row's product of transition matrices is found for
    all rows at once, the rows are chained, and a second pass gives each
    element its value.
    """
    n = len(scores)
    if not n:
        return np.zeros(0)
    width = max(1, math.isqrt(n))
    rows = -(-n // width)
    emit = np.ones((rows * width, 2))
    emit[:n, 1] = np.exp(np.clip(scores, -30, 30))
    emit /= emit.sum(axis=1, keepdims=True)
    steps = np.broadcast_to(moves, (rows * width, 2, 2)).copy()
    steps[:n][starts] = moves[0]
    steps *= emit[:, None, :]
    steps = steps.reshape(rows, width, 2, 2)

    def sweep(order: range, apply) -> np.ndarray:
        product = np.broadcast_to(np.eye(2), (rows, 2, 2)).copy()
        for t in order:
            product = apply(product, steps[:, t])
            product /= product.sum(axis=(1, 2), keepdims=True)
        return product

    ahead = sweep(range(width), lambda p, s: p @ s)
    before, after = np.empty((rows, 2)), np.empty((rows, 2))
    state = np.array([1.0, 0.0])
    for r in range(rows):
        before[r] = state
        state = state @ ahead[r]
        state /= state.sum()
    state = np.ones(2)
    for r in range(rows - 1, -1, -1):
        after[r] = state
        state = ahead[r] @ state
        state /= state.sum()
    forward, backward = np.empty((rows, width, 2)), np.empty((rows, width, 2))
    for t in range(width):
        before = np.einsum("ri,rij->rj", before, steps[:, t])
        before /= before.sum(axis=1, keepdims=True)
        forward[:, t] = before
    for t in range(width - 1, -1, -1):
        backward[:, t] = after
        after = np.einsum("rij,rj->ri", steps[:, t], after)
        after /= after.sum(axis=1, keepdims=True)
    both = (forward * backward).reshape(-1, 2)[:n]
    return both[:, 1] / both.sum(axis=1)


def viterbi(scores: Sequence[float], moves: np.ndarray) -> list[bool]:
    """The most likely labels of one sequence."""
    stay, enter, leave, keep = (math.log(x) for x in moves.ravel())
    zero, one, back = stay, enter, []
    for k, s in enumerate(scores):
        if k:
            from_zero = (zero + stay >= one + leave, zero + enter >= one + keep)
            zero, one = max(zero + stay, one + leave), max(zero + enter, one + keep)
            back.append(from_zero)
        one += s
    labels = [bool(one > zero)] if len(scores) else []
    for from_zero in reversed(back):
        labels.append(not from_zero[labels[-1]])
    return labels[::-1]


def fit(
    at: np.ndarray, what: np.ndarray, target: np.ndarray, starts: np.ndarray, features: int, rounds: int = 25
) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights of features, bias and label changes by gradient ascent on the likelihood.

    Element ``at[i]`` has feature ``what[i]``; ``target`` are the labels.
    Label changes are relative frequencies, the rest follows the difference
    between labels and marginals, with a step size for each weight.
    """
    moves = np.ones((2, 2))
    inside = ~starts[1:]
    np.add.at(moves, (target[:-1][inside].astype(int), target[1:][inside].astype(int)), 1)
    moves /= moves.sum(axis=1, keepdims=True)
    weights, bias = np.zeros(features), 0.0
    speed, bias_speed = np.full(features, 1e-6), 1e-6
    for _ in range(rounds):
        scores = bias + np.bincount(at, weights[what], minlength=len(target))
        error = target - marginals(scores, starts, moves)
        slope = np.bincount(what, error[at], minlength=features) - 0.05 * weights
        speed += slope**2
        weights += slope / np.sqrt(speed)
        bias_speed += error.sum() ** 2
        bias += error.sum() / math.sqrt(bias_speed)
    return weights, float(bias), moves
