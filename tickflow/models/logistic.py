"""Batch logistic regression across all symbols, with walk-forward evaluation.

The features are few and nearly collinear, so Spark's L-BFGS converges slowly. Newton's method
needs about six passes over the data, and all folds share the same passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.statistics import RELATIVE_STDDEV_TOLERANCE, sigmoid
from tickflow.models import descent
from tickflow.models.descent import Moments
from tickflow.models.learner import INTERCEPT
from tickflow.models.sums import as_matrix, sum_arrays
from tickflow.schemas import FEATURES
from tickflow.sources.tables import read_parquet, create_small_df, write_table
from tickflow.sources.workspace import materialize_to_parquet

MODEL_TABLE_SCHEMA = (
    "term string, n bigint, mean_value double, std_value double, weight double"
)
_FOLD_SCHEMA = "fold_year int, n_train bigint, intercept double, mean array<double>, slope array<double>"

PENALTY = 0.005
# The solver stops once the gradient guarantees every weight is within this distance of the optimum.
_TOLERANCE = 2e-4
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Term:
    """A feature's training mean, population standard deviation and standardized weight."""

    feature: str
    mean: float
    deviation: float
    weight: float

    @property
    def slope(self) -> float:
        """The change in log odds per unit of the feature, or zero if the feature was constant."""
        return (
            self.weight / self.deviation
            if self.deviation > RELATIVE_STDDEV_TOLERANCE * abs(self.mean)
            else 0.0
        )


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model fitted to `n` rows."""

    n: int
    terms: list[Term]
    intercept: float

    def probability(self) -> Column:
        """Return the probability of a price increase as a streaming-compatible expression."""
        contributions = (
            (F.col(term.feature) - term.mean) * term.slope for term in self.terms
        )
        return sigmoid(sum(contributions, F.lit(self.intercept)))


def fit(
    df: DataFrame, features: Sequence[str] = FEATURES, penalty: float = PENALTY
) -> LogisticModel | None:
    """Fit a model by minimizing mean log loss plus `penalty` times the squared weights (L2).

    Returns None unless both classes are present. Scans `df` several times.
    """
    return fit_folds(
        df.select(F.lit(0).alias("era"), "label", *features), [1], penalty
    ).get(1)


def score_walk_forward(
    training_df: DataFrame, features: Sequence[str] = FEATURES, penalty: float = PENALTY
) -> DataFrame:
    """Score each year with a model fitted to the labels that were known when the year began."""
    df = materialize_to_parquet(
        training_df.withColumn("fold_year", F.year("bar_time")), "training-rows"
    )
    years = [row.fold_year for row in df.select("fold_year").distinct().collect()]
    examples_df = df.select(F.year("label_time").alias("era"), "label", *features)
    folds = [
        (year, m.n, m.intercept, [t.mean for t in m.terms], [t.slope for t in m.terms])
        for year, m in fit_folds(examples_df, years, penalty).items()
    ]
    contributions_sql = " + ".join(
        f"({name} - mean[{i}]) * slope[{i}]" for i, name in enumerate(features)
    )
    # Safe to broadcast: there is at most one model per year.
    return (
        df.join(
            F.broadcast(create_small_df(df.sparkSession, folds, _FOLD_SCHEMA)),
            "fold_year",
        )
        .withColumn("proba_up", sigmoid(F.expr(f"intercept + {contributions_sql}")))
        .select("symbol", "bar_time", "fold_year", "n_train", "label", "proba_up")
    )


def save(spark: SparkSession, model: LogisticModel | None, path: str) -> DataFrame:
    """Write one row per term (no rows if `model` is None) and return the stored table."""
    terms = []
    if model is not None:
        terms = [
            (t.feature, model.n, t.mean, t.deviation, t.weight) for t in model.terms
        ]
        terms.append((INTERCEPT, model.n, None, None, model.intercept))
    return write_table(create_small_df(spark, terms, MODEL_TABLE_SCHEMA), path)


def load(spark: SparkSession, path: str) -> LogisticModel | None:
    """Load a model written by `save`, or return None if the table is empty."""
    rows_by_term = {
        row.term: row for row in read_parquet(spark, path, MODEL_TABLE_SCHEMA).collect()
    }
    if not rows_by_term:
        return None
    intercept = rows_by_term.pop(INTERCEPT)
    terms = [
        Term(row.term, row.mean_value, row.std_value, row.weight)
        for row in rows_by_term.values()
    ]
    return LogisticModel(intercept.n, terms, intercept.weight)


def fit_folds(
    examples_df: DataFrame, folds: list[int], penalty: float = PENALTY
) -> dict[int, LogisticModel]:
    """Fit one model per fold on rows with `era < fold`. Expects `era`, `label`, then features."""
    if penalty <= 0:
        raise ValueError("penalty must be positive, or there may be no single optimum")
    features = examples_df.columns[2:]
    scalers = _fit_scalers(examples_df, folds)
    solvers = {fold: _NewtonSolver(len(features), penalty) for fold in scalers}
    while trial_weights := {
        fold: solver.weights for fold, solver in solvers.items() if not solver.done
    }:
        for fold, sums in _compute_loss_derivatives(
            examples_df, scalers, trial_weights
        ).items():
            solvers[fold].advance(sums / scalers[fold].n)

    def build_model(scaler: Moments, weights: list[float]) -> LogisticModel:
        terms = map(
            Term, features, scaler.mean.tolist(), scaler.deviation.tolist(), weights
        )
        return LogisticModel(scaler.n, list(terms), weights[-1])

    return {
        fold: build_model(scalers[fold], solvers[fold].weights.tolist())
        for fold in scalers
    }


def _fit_scalers(examples_df: DataFrame, folds: list[int]) -> dict[int, Moments]:
    """Compute feature moments for each fold whose training rows contain both classes."""
    features = examples_df.columns[2:]

    def aggregate_features(agg_name: str) -> Column:
        return F.expr(f"array({', '.join(f'{agg_name}({name})' for name in features)})")

    aggregations = (
        F.count("*"),
        F.sum("label"),
        aggregate_features("avg"),
        aggregate_features("var_pop"),
    )
    era_stats = sorted(examples_df.groupBy("era").agg(*aggregations).collect())
    scalers = {}
    for fold in folds:
        scaler = Moments.of(np.empty((0, len(features))))
        total_positive = 0
        for _, n, n_positive, means, variances in (
            row for row in era_stats if row.era < fold
        ):
            scaler += Moments(n, np.array(means), n * np.array(variances))
            total_positive += n_positive
        if 0 < total_positive < scaler.n:
            scalers[fold] = scaler
    return scalers


def _compute_loss_derivatives(
    examples_df: DataFrame,
    scalers: dict[int, Moments],
    trial_weights: dict[int, np.ndarray],
) -> dict[int, np.ndarray]:
    """Sum each fold's log loss, gradient and Hessian at its trial weights in a single pass."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for rows in map(as_matrix, batches):
            for fold, weights in trial_weights.items():
                train_rows = rows[rows[:, 0] < fold]
                label = train_rows[:, 1]
                z = scalers[fold].scale(train_rows[:, 2:])
                log_odds = z @ weights
                probability = descent.sigmoid(log_odds)
                loss = np.logaddexp(0, log_odds).sum() - label @ log_odds
                hessian = (z.T * (probability * (1 - probability))) @ z
                yield fold, np.concatenate(
                    [[loss], (probability - label) @ z, hessian.ravel()]
                )

    return sum_arrays(
        examples_df.where(F.col("era") < max(trial_weights)), compute_partial_sums
    )


class _NewtonSolver:
    """Newton's method for one fold. Backtracks by halving any step that increases the loss."""

    def __init__(self, n_features: int, penalty: float) -> None:
        self.weights = np.zeros(n_features + 1)
        self.done = False
        self._curvature = 2 * penalty
        self._ridge = np.diag([self._curvature] * n_features + [0])
        self._best_loss, self._best_weights = np.inf, self.weights
        self._passes = 0

    def advance(self, mean_derivatives: np.ndarray) -> None:
        """Take one step, given the mean of `_compute_loss_derivatives` at the current weights."""
        self._passes += 1
        if self._passes > _MAX_ITERATIONS:
            raise RuntimeError(
                f"the logistic model has not settled after {_MAX_ITERATIONS} passes"
            )
        weights = self.weights
        n_weights = len(self.weights)
        loss = mean_derivatives[0] + weights @ self._ridge @ weights / 2
        gradient = mean_derivatives[1 : n_weights + 1] + self._ridge @ weights
        hessian = (
            mean_derivatives[n_weights + 1 :].reshape(n_weights, n_weights)
            + self._ridge
        )

        self.done = np.linalg.norm(gradient) <= _TOLERANCE * self._curvature
        if self.done or loss <= self._best_loss:
            self._best_loss, self._best_weights = loss, weights
            self.weights = weights - np.linalg.solve(hessian, gradient)
        else:
            self.weights = (weights + self._best_weights) / 2
