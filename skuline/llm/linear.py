"""Linear support vector machines fitted by dual coordinate descent, and calibrated scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Rows:
    """Sparse rows: row ``i`` has the features ``index[begin[i]:begin[i + 1]]`` with their values."""

    begin: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def __len__(self) -> int:
        return len(self.begin) - 1

    def take(self, rows: np.ndarray) -> Rows:
        parts = [slice(self.begin[i], self.begin[i + 1]) for i in rows]
        sizes = [p.stop - p.start for p in parts]
        empty = np.zeros(0, self.index.dtype)
        return Rows(
            np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]),
            np.concatenate([self.index[p] for p in parts] or [empty]),
            np.concatenate([self.value[p] for p in parts] or [empty.astype(self.value.dtype)]),
        )

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.index] * self.value)])
        return sums[self.begin[1:]] - sums[self.begin[:-1]] + bias


def fit_hinge(rows: Rows, positive: np.ndarray, features: int, cost: float = 1.0, passes: int = 20) -> tuple[np.ndarray, float]:
    """Weights and bias of least L2 norm plus ``cost`` times the hinge loss.

    Each step solves the dual problem for one row's multiplier, kept between 0 and that row's
    cost, while ``weights`` always equal the sum over rows of multiplier, sign and features. Both classes
    weigh the same in all. It ends early when a pass changes nothing that matters."""
    weights, bias = np.zeros(features), 0.0
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, max(1, positive.sum()), max(1, (~positive).sum()))
    bound = cost * len(rows) / (2.0 * share)
    multiplier = np.zeros(len(rows))
    cells = [slice(a, b) for a, b in zip(rows.begin[:-1], rows.begin[1:])]
    curvature = np.array([1.0 + (rows.value[c].astype(float) ** 2).sum() for c in cells])
    order = np.random.default_rng(7)
    for _ in range(passes):
        largest = 0.0
        for i in order.permutation(len(rows)):
            index, value = rows.index[cells[i]], rows.value[cells[i]]
            slope = sign[i] * (weights[index] @ value + bias) - 1.0
            new = min(max(multiplier[i] - slope / curvature[i], 0.0), bound[i])
            if change := new - multiplier[i]:
                multiplier[i] = new
                weights[index] += change * sign[i] * value
                bias += change * sign[i]
                largest = max(largest, abs(change))
        if largest < 1e-3:
            break
    return weights, bias


def fit_sigmoid(margins: np.ndarray, positive: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities, both classes weighing the same.

    Targets are kept off 0 and 1 by the class sizes, so that separable classes stay finite."""
    n1, n0 = max(1, positive.sum()), max(1, (~positive).sum())
    target = np.where(positive, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    weight = np.where(positive, 0.5 / n1, 0.5 / n0)
    x = np.stack([margins, np.ones(len(margins))])
    found = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(found @ x, -30, 30)))
        gradient = x @ (weight * (p - target)) + 1e-6 * found
        hessian = (x * (weight * p * (1 - p))) @ x.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        found -= step * min(1.0, 5.0 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return float(found[0]), float(found[1])
