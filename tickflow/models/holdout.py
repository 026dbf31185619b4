"""Time-based train/holdout splitting and model evaluation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.statistics import share
from tickflow.functions.trading import is_correct_prediction
from tickflow.operators.scoring import compute_auc

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 500_000


def is_known_before(cutoff_date: str) -> Column:
    """Return whether a row is safe to train on: both its bar and its label precede the cutoff."""
    return F.col("label_time") < F.to_timestamp(F.lit(cutoff_date))


def is_held_out(cutoff_date: str) -> Column:
    """Return whether a row falls in the holdout period."""
    return F.col("bar_time") >= F.to_timestamp(F.lit(cutoff_date))


def repartition_deterministically(
    df: DataFrame, num_rows: int, keys: Sequence[str], *sort_cols: str
) -> DataFrame:
    """Partition and sort by row content alone so seeded training is reproducible on any cluster."""
    num_partitions = max(_MIN_PARTITIONS, math.ceil(num_rows / _ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys, *sort_cols)


def evaluate_scores(scores: DataFrame) -> dict[str, float | None]:
    """Return the row count, accuracy and ROC AUC of the scored rows."""
    metrics = scores.agg(
        F.count("*"), share(is_correct_prediction("proba_up", "label"))
    ).first()
    auc = compute_auc(scores, [], outcome="label").first().auc
    return {"scored_rows": metrics[0], "accuracy": metrics[1], "auc": auc}
