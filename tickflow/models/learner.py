"""Task-side logic for online training: process one time slice from its starting model state."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa

from tickflow.models.descent import Moments, weight_jacobian, sigmoid, weight_history
from tickflow.operators.series import IS_OVERLAP, SLICE
from tickflow.settings import TradingSettings

INTERCEPT = "intercept"

_MOMENTS_SCHEMA = "struct<n: bigint, mean: array<double>, squares: array<double>>"
_MODEL_SCHEMA = f"struct<scaler: {_MOMENTS_SCHEMA}, weights: array<array<double>>, learned_until: timestamp>"

# A null model is untrained. `moved` is the largest change in a starting weight in the last pass.
MODELS_SCHEMA = f"symbol string, model {_MODEL_SCHEMA}"
START_STATE_SCHEMA = f"{MODELS_SCHEMA}, {SLICE} bigint, moved double"
TRIAL_SCHEMA = f"{START_STATE_SCHEMA}, reached {_MODEL_SCHEMA}, jacobians array<array<array<double>>>"

# Small enough for the intermediate arrays to fit in the CPU cache.
_CHUNK_ROWS = 2048

Record = dict[str, Any]


@dataclass(frozen=True)
class Head:
    """Configuration for one weight vector. Heads share a symbol's rows, scaler and shuffle."""

    output: str = "proba_up"
    label: str = "label"
    rate: float = TradingSettings.learning_rate
    ignores: tuple[str, ...] = ()


@dataclass(frozen=True)
class _ModelState:
    scaler: Moments
    weights: np.ndarray
    learned_until: datetime | None = None

    @classmethod
    def read(cls, record: Record) -> _ModelState:
        return cls(
            _deserialize_moments(record["scaler"]),
            np.array(record["weights"]),
            record["learned_until"],
        )

    def stored(self) -> Record:
        return vars(self) | {
            "scaler": _serialize_moments(self.scaler),
            "weights": self.weights.tolist(),
        }


def _deserialize_moments(record: Record) -> Moments:
    return Moments(record["n"], np.array(record["mean"]), np.array(record["squares"]))


def _serialize_moments(moments: Moments) -> Record:
    return {
        "n": int(moments.n),
        "mean": moments.mean.tolist(),
        "squares": moments.squares.tolist(),
    }


@dataclass(frozen=True)
class _Chunk:
    """Training history for consecutive rows. Scalers and weights begin with the initial state."""

    scalers: Moments
    inputs: list[np.ndarray]
    weights: np.ndarray

    @property
    def end(self) -> _ModelState:
        return _ModelState(self.scalers[-1], self.weights[:, -1])


@dataclass(frozen=True)
class Learner:
    """Trains each head on `features`. Training lags prediction by `ahead` rows.

    Methods take a slice's rows in any order, plus its `START_STATE_SCHEMA` row if it has one.
    """

    features: tuple[str, ...]
    heads: tuple[Head, ...]
    ahead: int = 0

    @property
    def label(self) -> str:
        """The label column that must be non-null for a row to be used in training."""
        return self.heads[0].label

    def predict(
        self, rows: pa.Table, start_state: pa.Table, passthrough_cols: Sequence[str]
    ) -> pa.Table:
        """Return `passthrough_cols`, the running training row count and each head's probability.

        The first `ahead` rows of a slice are scored by the previous slice, as its overlap rows.
        """
        rows, x = self._in_order(rows)
        model = self._starting_model(start_state)
        train_mask = rows[self.label].is_valid().to_numpy()
        if IS_OVERLAP in rows.column_names:
            train_mask = train_mask & ~rows[IS_OVERLAP].to_numpy()
        n_learned = np.append(np.zeros(self.ahead + 1, np.int64), train_mask.cumsum())[
            : len(rows)
        ]

        probabilities = np.empty((len(self.heads), len(rows)))
        probabilities[:, n_learned == 0] = sigmoid(
            model.weights @ model.scaler.scale(x[n_learned == 0]).T
        )
        train_labels = rows.select(list({head.label for head in self.heads})).filter(
            train_mask
        )
        for offset, chunk in zip(
            count(0, _CHUNK_ROWS), self._learn(train_labels, x[train_mask], model)
        ):
            row_range = slice(
                *np.searchsorted(n_learned, [offset, offset + _CHUNK_ROWS], "right")
            )
            steps = n_learned[row_range] - offset
            z = chunk.scalers[steps].scale(x[row_range])
            probabilities[:, row_range] = sigmoid(
                np.einsum("hrt,rt->hr", chunk.weights[:, steps], z)
            )

        result = rows.select(passthrough_cols).append_column(
            "n_learned", [model.scaler.n + n_learned]
        )
        for head, probability in zip(self.heads, probabilities):
            result = result.append_column(head.output, [probability])
        return result.slice(self.ahead if model.scaler.n else 0)

    def finish(self, rows: pa.Table, start_state: pa.Table) -> list[Record]:
        """Train on the slice and return the final model as a `START_STATE_SCHEMA` row."""
        labeled_rows, x = self._in_order(rows.filter(rows[self.label].is_valid()))
        model = self._starting_model(start_state)
        for chunk in self._learn(labeled_rows, x, model):
            model = replace(
                chunk.end, learned_until=labeled_rows["bar_time"][-1].as_py()
            )
        return [_get_slice_key(rows, start_state) | {"model": model.stored()}]

    def first_guesses(self, slice_stats: pa.Table) -> list[Record]:
        """Build one symbol's initial `START_STATE_SCHEMA` rows from each slice's `seen` moments."""
        model = self._starting_model(slice_stats)
        start_states = []
        for stats in slice_stats.sort_by(SLICE).to_pylist():
            start_states.append(stats | {"model": model.stored()})
            if moments := stats["seen"]:
                model = _ModelState(
                    model.scaler + _deserialize_moments(moments),
                    model.weights,
                    stats["until"],
                )
        return start_states

    def try_out(self, rows: pa.Table, start_state: pa.Table) -> list[Record]:
        """Return a `TRIAL_SCHEMA` row: the trained model and its Jacobians w.r.t. start weights."""
        rows, x = self._in_order(rows)
        start_model = end_model = self._starting_model(start_state)
        jacobians = [np.eye(len(self.features) + 1) for _ in self.heads]
        for chunk in self._learn(rows, x, start_model):
            end_model = chunk.end
            for i, head in enumerate(self.heads):
                chunk_jacobian = weight_jacobian(
                    chunk.inputs[i], chunk.weights[i], head.rate
                )
                jacobians[i] = chunk_jacobian @ jacobians[i]
        result = {
            "reached": end_model.stored(),
            "jacobians": np.array(jacobians).tolist(),
        }
        return [
            _get_slice_key(rows, start_state) | {"model": start_model.stored()} | result
        ]

    def _in_order(self, rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
        times = rows["bar_time"].to_numpy()
        if not (times[:-1] < times[1:]).all():
            rows = rows.sort_by(
                [(name, "ascending") for name in ("bar_time", *self.features)]
            )
        x = np.empty((len(rows), len(self.features)), order="F")
        for i, name in enumerate(self.features):
            x[:, i] = rows[name].to_numpy()
        return rows, x

    def _starting_model(self, start_state: pa.Table) -> _ModelState:
        if len(start_state) and (record := start_state["model"][0].as_py()):
            return _ModelState.read(record)
        n_features = len(self.features)
        return _ModelState(
            Moments.of(np.empty((0, n_features))),
            np.zeros((len(self.heads), n_features + 1)),
        )

    def _learn(
        self, rows: pa.Table, x: np.ndarray, model: _ModelState
    ) -> Iterator[_Chunk]:
        labels = [rows[head.label].to_numpy() for head in self.heads]
        feature_masks = [
            ~np.isin([*self.features, INTERCEPT], head.ignores) for head in self.heads
        ]
        for offset in range(0, len(x), _CHUNK_ROWS):
            row_range = slice(offset, offset + _CHUNK_ROWS)
            scalers = model.scaler.history(x[row_range])
            z = scalers[1:].scale(x[row_range])
            inputs = [z if mask.all() else z * mask for mask in feature_masks]
            histories = [
                weight_history(head_inputs, label[row_range], weights, head.rate)
                for head, head_inputs, label, weights in zip(
                    self.heads, inputs, labels, model.weights
                )
            ]
            chunk = _Chunk(scalers, inputs, np.array(histories))
            yield chunk
            model = chunk.end


def _get_slice_key(rows: pa.Table, start_state: pa.Table) -> Record:
    return (
        (rows if len(rows) else start_state)
        .select(["symbol", SLICE])
        .slice(0, 1)
        .to_pylist()[0]
    )


def refine_start_states(trials: pa.Table) -> list[Record]:
    """Refine one symbol's start states by propagating each slice's end weights to the next.

    The first trial's start state must be exact. End weights are first adjusted with the Jacobian
    to account for the change in their own slice's starting weights.
    """
    sorted_trials = trials.sort_by(SLICE).to_pylist()
    weights = np.array(sorted_trials[0]["model"]["weights"])
    start_states = []
    for trial in sorted_trials:
        delta = weights - trial["model"]["weights"]
        refined_model = trial["model"] | {"weights": weights.tolist()}
        start_states.append(
            trial | {"model": refined_model, "moved": float(np.abs(delta).max())}
        )
        correction = np.einsum("hij,hj->hi", trial["jacobians"], delta)
        weights = trial["reached"]["weights"] + np.nan_to_num(
            correction, posinf=0, neginf=0
        )
    return start_states
