"""One logistic model shared by all symbols, updated at the start of every month.

The weights come from linear discriminant analysis, whose class probability is logistic. Its
sufficient statistics (sums of the features, the label and their products) accumulate month by
month, so all monthly models are fitted in a single pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.columns import alias_columns
from tickflow.functions.statistics import sigmoid
from tickflow.models.scaling import scale_free_features
from tickflow.models.sums import as_matrix, sum_arrays
from tickflow.schemas import FEATURES
from tickflow.sources.tables import create_small_df
from tickflow.sources.workspace import materialize

_WEIGHT_FIELDS = ", ".join(f"weight_{name} double" for name in FEATURES)
_MODEL_SCHEMA = f"month int, n_learned bigint, intercept double, {_WEIGHT_FIELDS}"

# `_RIDGE_PENALTY + _PRIOR_ROWS / n` is added to each feature's variance to stabilize early models.
_RIDGE_PENALTY = 0.01
_PRIOR_ROWS = 50


def _month_index(time_col: str) -> Column:
    return F.year(time_col) * 12 + F.month(time_col)


def score_then_train(training_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the scored rows and the final model as a single-row DataFrame.

    Each row is scored by a model fitted to the labels known at the start of its month.
    """
    features_df = materialize(
        training_df.select(
            "symbol",
            "bar_time",
            "label",
            *alias_columns(
                month=_month_index("bar_time"), label_month=_month_index("label_time")
            ),
            *alias_columns(**scale_free_features()),
        )
    )
    monthly_sums = _compute_monthly_sums(features_df)
    models, cumulative_sums = [], 0.0
    for month in range(min(monthly_sums, default=0), max(monthly_sums, default=-1) + 1):
        cumulative_sums = cumulative_sums + monthly_sums.get(month, 0.0)
        models.append((month + 1, *_fit_discriminant(cumulative_sums)))

    # Safe to broadcast: there are at most twelve models per year.
    models_df = F.broadcast(
        create_small_df(features_df.sparkSession, models, _MODEL_SCHEMA)
    )
    terms = (F.col(name) * F.col(f"weight_{name}") for name in FEATURES)
    scores_df = features_df.join(models_df, "month", "left").select(
        "symbol",
        "bar_time",
        "label",
        F.zeroifnull("n_learned").alias("n_learned"),
        sigmoid(F.zeroifnull(sum(terms, F.col("intercept")))).alias("proba_up"),
    )
    return scores_df, create_small_df(
        features_df.sparkSession, models[-1:], _MODEL_SCHEMA
    ).drop("month")


def _compute_monthly_sums(df: DataFrame) -> dict[int, np.ndarray]:
    """Compute the Gram matrix of [1, label, features] for each `label_month`."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for rows in map(as_matrix, batches):
            for month in np.unique(rows[:, 0]):
                month_rows = rows[rows[:, 0] == month, 1:]
                yield int(month), month_rows.T @ month_rows

    sums = sum_arrays(
        df.select("label_month", F.lit(1), "label", *FEATURES), compute_partial_sums
    )
    return {month: flat.reshape(len(FEATURES) + 2, -1) for month, flat in sums.items()}


def _fit_discriminant(sums: np.ndarray) -> tuple:
    """Fit a linear discriminant from `sums` and return the row count, intercept and weights."""
    n, n_up = sums[0, 0], sums[0, 1]
    n_down = n - n_up
    mean = sums[0, 2:] / n
    mean_up = sums[1, 2:] / n_up if n_up else mean
    mean_down = (sums[0, 2:] - sums[1, 2:]) / n_down if n_down else mean
    within_class_scatter = (
        sums[2:, 2:]
        - n_up * np.outer(mean_up, mean_up)
        - n_down * np.outer(mean_down, mean_down)
    )
    covariance = within_class_scatter / n + (_RIDGE_PENALTY + _PRIOR_ROWS / n) * np.eye(
        len(mean)
    )
    weights = np.linalg.solve(covariance, mean_up - mean_down)
    intercept = np.log((n_up + 1) / (n_down + 1)) - weights @ (mean_up + mean_down) / 2
    return int(n), float(intercept), *weights.tolist()
