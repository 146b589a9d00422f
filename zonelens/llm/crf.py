"""A linear-chain conditional random field with two labels, 0 and 1.

Label 1's score at a place is the weighted sum of its features; label 0's is
0. Neighbouring labels add a transition score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Field(NamedTuple):
    weights: np.ndarray  # of the features
    moves: np.ndarray  # [from, to]


def untrained(features: int) -> Field:
    return Field(np.zeros(features), np.zeros((2, 2)))


def fit(sequences: list[tuple[np.ndarray, np.ndarray]], steps: int = 200, rate: float = 0.3, decay: float = 1e-4) -> Field:
    """Maximum likelihood by Adam.

    Each entry holds a (length, features) array and the label at each place."""
    if not sequences:
        raise ValueError("no sequences to learn from")
    sequences = sorted(sequences, key=lambda s: -len(s[0]))
    lengths = np.array([len(x) for x, _ in sequences])
    longest, features = lengths[0], sequences[0][0].shape[1]
    x = np.zeros((longest, len(sequences), features))
    labels = np.zeros((longest, len(sequences)), int)
    for i, (rows, own) in enumerate(sequences):
        x[: len(rows), i] = rows
        labels[: len(rows), i] = own
    alive = [int(np.searchsorted(-lengths, -t, "left")) for t in range(longest)]  # longer than t
    inside = np.arange(longest)[:, None] < lengths
    seen_moves = np.bincount((labels[:-1] * 2 + labels[1:])[inside[1:]], minlength=4).reshape(2, 2).astype(float)

    theta, mean, square = np.zeros(features + 4), 0.0, 0.0
    for step in range(1, steps + 1):
        weights, moves = theta[:features], theta[features:].reshape(2, 2)
        score = np.zeros((longest, len(sequences), 2))
        score[..., 1] = x @ weights
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            n = alive[t]
            ahead[t, :n] += np.logaddexp(ahead[t - 1, :n, :1] + moves[0], ahead[t - 1, :n, 1:] + moves[1])
        for t in range(longest - 2, -1, -1):
            n = alive[t + 1]
            to = behind[t + 1, :n] + score[t + 1, :n]
            behind[t, :n] = np.logaddexp(to[:, :1] + moves[:, 0], to[:, 1:] + moves[:, 1])
        total = np.logaddexp(*(ahead[0] + behind[0]).T)
        one = np.exp(ahead[..., 1] + behind[..., 1] - total) * inside
        slope = np.einsum("tdf,td->f", x, labels * inside - one)
        to = behind[1:] + score[1:]
        joint = np.exp(ahead[:-1, :, :, None] + moves + to[:, :, None] - total[:, None, None])
        expected = (joint * inside[1:, :, None, None]).sum(axis=(0, 1))
        gradient = np.concatenate((slope, (seen_moves - expected).ravel())) / lengths.sum() - decay * theta
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Field(theta[:features], theta[features:].reshape(2, 2))


def viterbi(scores: list[float], moves: np.ndarray) -> list[int]:
    """The most likely labels, given label 1's score at each place; ties go to 1."""
    (stay0, up), (down, stay1) = moves.tolist()
    zero, one, back = 0.0, 0.0, []
    for place, score in enumerate(scores):
        if place:
            from_one = (one + down >= zero + stay0, one + stay1 >= zero + up)
            zero, one = max(one + down, zero + stay0), max(one + stay1, zero + up)
            back.append(from_one)
        one += score
    labels = [int(one >= zero)] if scores else []
    for from_one in reversed(back):
        labels.append(int(from_one[labels[-1]]))
    return labels[::-1]
