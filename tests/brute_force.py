"""Sequential, single-machine reference implementations of the models."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd

from tests.helpers import from_sql, to_pandas
from tickflow.schemas import FEATURES


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


def standardize(x, mean, std):
    has_variance = std > 1e-9 * np.abs(mean)
    return np.where(has_variance, (x - mean) / np.where(has_variance, std, 1), 0)


class OnlineModel:
    def __init__(self, n_features: int, rate: float = 0.01) -> None:
        self.n, self.intercept, self.rate = 0, 0.0, rate
        self.mean, self.squares, self.weights = np.zeros((3, n_features))

    @property
    def deviation(self):
        return np.sqrt(self.squares / max(self.n, 1))

    def predict(self, x) -> float:
        return sigmoid(
            self.weights @ standardize(x, self.mean, self.deviation) + self.intercept
        )

    def learn(self, x, label) -> None:
        self.n += 1
        delta = x - self.mean
        self.mean += delta / self.n
        self.squares += delta * (x - self.mean)
        error = self.predict(x) - label
        self.weights -= self.rate * error * standardize(x, self.mean, self.deviation)
        self.intercept -= self.rate * error


def with_online_predictions(
    rows: pd.DataFrame,
    features: Sequence[str] = FEATURES,
    rate: float = 0.01,
    delay: int = 1,
) -> pd.DataFrame:
    """Add `proba_up` to time-ordered rows, training on row `i - delay` before predicting row `i`."""
    probabilities = pd.Series(np.nan, rows.index)
    for _, group in rows.groupby("symbol"):
        x = group[list(features)].to_numpy(float)
        labels = group.label.to_numpy()
        model = OnlineModel(len(features), rate)
        predictions = []
        for i in range(len(group)):
            if i >= delay:
                model.learn(x[i - delay], labels[i - delay])
            predictions.append(model.predict(x[i]))
        probabilities[group.index] = predictions
    return rows.assign(proba_up=probabilities)


def with_trades(rows: pd.DataFrame) -> pd.DataFrame:
    signal = (rows.proba_up >= 0.6).astype("int32")
    return rows.assign(
        signal=signal, y_true=rows.label, trade_pnl=signal * (rows.ret_fwd - 1e-4)
    )


def summarize_results(decisions: pd.DataFrame) -> pd.DataFrame:
    by_symbol = decisions.assign(right=decisions.signal == decisions.y_true).groupby(
        "symbol"
    )
    return by_symbol.agg(
        n=("right", "size"),
        accuracy=("right", "mean"),
        trades=("signal", "sum"),
        pnl=("trade_pnl", "sum"),
    ).reset_index()


def with_deltas(rows: pd.DataFrame, price_column: str) -> pd.DataFrame:
    prices = rows.groupby("symbol")[price_column]
    return rows.assign(delta1=prices.diff(1), delta3=prices.diff(3))


def compute_accuracy_progress(
    predictions: pd.DataFrame, window: int = 500, step: int = 1000
) -> pd.DataFrame:
    records = []
    for symbol, group in predictions.groupby("symbol"):
        correct = ((group.proba_up > 0.5) == group.label).to_numpy()
        for n in {*range(step, len(correct), step), len(correct)}:
            records.append(
                (
                    symbol,
                    n,
                    correct[:n].mean(),
                    correct[:n][-window:].mean(),
                    n == len(correct),
                )
            )
    return pd.DataFrame(
        records, columns=["symbol", "n", "acc_global", "acc_rolling", "is_final"]
    )


class BatchModel:
    """L2-regularized logistic regression, fitted by gradient descent until convergence."""

    def __init__(self, rows: pd.DataFrame) -> None:
        x = rows[list(FEATURES)].to_numpy(float)
        self.mean = x.mean(axis=0)
        self.deviation = x.std(axis=0)
        z = self._inputs(rows)
        labels = rows.label.to_numpy()
        ridge = np.append(np.full(len(FEATURES), 0.01), 0)
        preconditioner = np.linalg.inv(z.T @ z / len(z) / 4 + np.diag(ridge))
        self.weights = np.zeros(z.shape[1])
        gradient = np.ones(1)
        while np.abs(gradient).max() > 1e-9:
            gradient = (sigmoid(z @ self.weights) - labels) @ z / len(
                z
            ) + ridge * self.weights
            self.weights -= preconditioner @ gradient

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return sigmoid(self._inputs(rows) @ self.weights)

    def chance_of_label(self, rows: pd.DataFrame) -> np.ndarray:
        """Return P(true label), avoiding the precision loss of `1 - predict` when P(up) is near 1."""
        return sigmoid(
            self._inputs(rows) @ self.weights * (2 * rows.label.to_numpy() - 1)
        )

    def _inputs(self, rows: pd.DataFrame) -> np.ndarray:
        z = standardize(rows[list(FEATURES)].to_numpy(float), self.mean, self.deviation)
        return np.column_stack([z, np.ones(len(z))])


def auc(score: pd.Series, label: pd.Series) -> float:
    n_positive = label.sum()
    return (score.rank()[label == 1].mean() - (n_positive + 1) / 2) / (
        len(label) - n_positive
    )


def exact_closed_bars(folder: str) -> list[tuple]:
    """Return the streaming job's expected bars as archive rows, using decimal arithmetic for means."""

    def round_half_up(value: Decimal) -> Decimal:
        return value.quantize(Decimal("1e-8"), ROUND_HALF_UP)

    def mean(prices: pd.Series) -> float:
        return float(
            round_half_up(
                sum(round_half_up(Decimal(str(p))) for p in prices) / len(prices)
            )
        )

    closed_bars = to_pandas(from_sql("stream_bars", folder), "bar_time")
    ticks = (
        to_pandas(from_sql("ticks_in_bars", folder), "bar_time")
        .query("on_time")
        .merge(closed_bars)
    )
    return [
        (*key, mean(prices), 0)
        for key, prices in ticks.groupby(["bar_time", "symbol"]).price
    ]
