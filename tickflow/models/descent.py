"""The arithmetic of logistic regression on a few thousand rows, inside a task."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tickflow.functions.statistics import RELATIVE_STDDEV_TOLERANCE

_BLOCK_ROWS = 64


@dataclass(frozen=True)
class Moments:
    """A count, with the mean and the summed squared deviations of each feature.

    The fields of a history have one more leading axis, and indexing picks moments in time.
    """

    n: np.ndarray | int
    mean: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> Moments:
        """The moments of these rows; zeros if there are none."""
        if not len(x):
            return cls(0, np.zeros(x.shape[1]), np.zeros(x.shape[1]))
        offsets = x - x[0]
        return cls(len(x), x[0] + offsets.mean(axis=0), offsets.var(axis=0) * len(x))

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        apart = other.mean - self.mean
        share = other.n / max(n, 1)
        between = apart * apart * (self.n * share)
        return Moments(
            n, self.mean + apart * share, self.squares + other.squares + between
        )

    def __getitem__(self, index: slice | int | np.ndarray) -> Moments:
        return Moments(self.n[index], self.mean[index], self.squares[index])

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviations."""
        return np.sqrt(np.maximum(self.squares, 0) / np.maximum(self.n, 1)[..., None])

    def history(self, x: np.ndarray) -> Moments:
        """These moments, followed by those after each row of `x` (Welford's updates)."""
        origin = self.mean if self.n else x[0]
        offsets = np.vstack([np.zeros_like(origin), x - origin])
        n = self.n + np.arange(len(offsets))
        means = offsets.cumsum(axis=0) / np.maximum(n, 1)[:, None]
        growth = (offsets[1:] - means[:-1]) * (offsets[1:] - means[1:])
        return Moments(
            n, origin + means, np.vstack([self.squares, growth]).cumsum(axis=0)
        )

    def scale(self, x: np.ndarray) -> np.ndarray:
        """Standardise the rows and append a 1 for the intercept. A history scales row by row."""
        deviation = self.deviation
        z = np.zeros((len(x), x.shape[1] + 1))
        varies = deviation > RELATIVE_STDDEV_TOLERANCE * np.abs(self.mean)
        np.divide(x - self.mean, deviation, out=z[:, :-1], where=varies)
        z[:, -1] = 1
        return z


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def weight_history(
    z: np.ndarray, labels: np.ndarray, start: np.ndarray, rate: float
) -> np.ndarray:
    """The starting weights, followed by those after a gradient step on each row.

    A step adds a multiple of its row to the weights. Within a block, a row's log odds are thus
    those under the block's first weights plus its overlap with the steps taken since.
    """
    weights, all_steps = start, np.zeros(len(z))
    for first in range(0, len(z), _BLOCK_ROWS):
        part = slice(first, first + _BLOCK_ROWS)
        block, steps = z[part], all_steps[part]
        rows = zip((block @ weights).tolist(), block @ block.T, labels[part].tolist())
        for at, (log_odds, overlaps, label) in enumerate(rows):
            log_odds += float(overlaps.dot(steps))
            steps[at] = rate * (label - 0.5 - 0.5 * math.tanh(0.5 * log_odds))
        weights = weights + steps @ block
    return np.vstack([start, z * all_steps[:, None]]).cumsum(axis=0)


def weight_jacobian(z: np.ndarray, history: np.ndarray, rate: float) -> np.ndarray:
    """The Jacobian of the last weights of `history` with respect to the first.

    It is a product of one rank-one factor per row, taken here in many lanes at once.
    """
    chance = sigmoid((z * history[:-1]).sum(axis=1))
    lanes, width = math.isqrt(len(z)) + 1, z.shape[1]
    factors = np.zeros((lanes * lanes, width))
    factors[: len(z)] = z * np.sqrt(rate * chance * (1 - chance))[:, None]

    products = np.tile(np.eye(width), (lanes, 1, 1))
    for factor in factors.reshape(lanes, lanes, width).swapaxes(0, 1):
        products -= factor[:, :, None] * (factor[:, None, :] @ products)
    jacobian = np.eye(width)
    for product in products:
        jacobian = product @ jacobian
    return jacobian
