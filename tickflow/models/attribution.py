"""Exact per-feature Shapley values for gradient-boosted tree predictions.

An excluded feature is marginalized by following both branches of its splits, weighted by their
fractions of the training rows (Lundberg et al., 2020). A leaf's contribution then depends only on
which of its few path conditions a row satisfies, so it is precomputed as a lookup table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.columns import alias_columns
from tickflow.models.boosted import get_feature_names
from tickflow.sources.tables import create_empty_df
from tickflow.sources.workspace import materialize, new_shared_path

CONTRIBUTIONS_SCHEMA = (
    "symbol string, bar_time timestamp, proba_up double, base_log_odds double, feature string, "
    "feature_value double, contribution double, mean_abs_contribution double, feature_rank int"
)


@dataclass(frozen=True)
class Condition:
    """One feature's bounds on a tree path, and the fraction of training rows passing its splits."""

    above: float = -math.inf
    up_to: float = math.inf
    share: float = 1.0

    def is_met(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the feature values that fall within the bounds."""
        return (values > self.above) & (values <= self.up_to)


@dataclass(frozen=True)
class Leaf:
    """A leaf's log-odds contribution and its path conditions, keyed by feature index."""

    value: float
    conditions: dict[int, Condition]

    def expected(self, outcomes: dict[int, bool]) -> float:
        """Return the leaf's expected contribution given only these condition outcomes."""
        return self.value * math.prod(
            outcomes.get(f, c.share) for f, c in self.conditions.items()
        )

    def shapley_table(self) -> np.ndarray:
        """Return per-feature Shapley values, with rows indexed by the bitmask of conditions met."""
        features = list(self.conditions)
        table = np.zeros((2 ** len(features), len(features)))
        for row, bits in enumerate(product((False, True), repeat=len(features))):
            outcomes = dict(zip(features, bits))
            for column, feature in enumerate(features):
                others = [other for other in features if other != feature]
                for size in range(len(features)):
                    weight = 1 / (len(features) * math.comb(len(others), size))
                    for coalition in combinations(others, size):
                        observed = {other: outcomes[other] for other in coalition}
                        marginal = self.expected(
                            observed | {feature: outcomes[feature]}
                        ) - self.expected(observed)
                        table[row, column] += weight * marginal
        return table


def explain(model: PipelineModel | None, predictions: DataFrame) -> DataFrame:
    """Return one row per prediction and feature, ranking features by mean absolute contribution.

    A prediction's contributions and `base_log_odds` sum to the log odds of its `proba_up`.
    """
    if model is None:
        return create_empty_df(predictions.sparkSession, CONTRIBUTIONS_SCHEMA)
    features = get_feature_names(model)
    leaves = read_leaves(predictions.sparkSession, model)
    tables = [
        (leaf.conditions, leaf.shapley_table()) for leaf in leaves if leaf.conditions
    ]

    def add_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [batch[name].to_numpy() for name in features]
            totals = np.zeros((len(features), len(batch)))
            for conditions, table in tables:
                bitmask = 0
                for feature_idx, condition in conditions.items():
                    bitmask = 2 * bitmask + condition.is_met(values[feature_idx])
                totals[list(conditions)] += table[bitmask].T
            for name, total in zip(features, totals):
                batch = batch.append_column(f"from_{name}", pa.array(total))
            yield batch

    input_df = predictions.select("symbol", "bar_time", "proba_up", *features)
    contribution_ddl = ", ".join(f"from_{name} double" for name in features)
    wide_df = materialize(
        input_df.mapInArrow(
            add_contributions, f"{input_df.schema.toDDL()}, {contribution_ddl}"
        )
    )

    importance = wide_df.agg(
        *[F.avg(F.abs(f"from_{name}")).alias(name) for name in features]
    ).first()
    ranked_features = sorted(features, key=lambda name: -(importance[name] or 0))
    feature_columns = [
        alias_columns(
            feature=F.lit(name),
            feature_value=F.col(name).cast("double"),
            contribution=F.col(f"from_{name}"),
            mean_abs_contribution=F.lit(importance[name]).cast("double"),
            feature_rank=F.lit(rank),
        )
        for rank, name in enumerate(ranked_features, start=1)
    ]
    base_log_odds = F.lit(sum(leaf.expected({}) for leaf in leaves)).alias(
        "base_log_odds"
    )
    unpivoted = F.inline(F.array(*[F.struct(*columns) for columns in feature_columns]))
    return wide_df.select("symbol", "bar_time", "proba_up", base_log_odds, unpivoted)


def read_leaves(spark: SparkSession, model: PipelineModel) -> list[Leaf]:
    """Read all leaves from a saved copy of the model, as PySpark hides nodes and row counts."""
    gbt_model = model.stages[-1]
    path = new_shared_path(spark, "trees")
    gbt_model.save(path)
    node_rows = spark.read.parquet(f"{path}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    # Spark's boosted classifier predicts half the log odds.
    scales = [2 * weight for weight in gbt_model.treeWeights]

    def iter_leaves(
        tree_id: int, node: Row, conditions: dict[int, Condition]
    ) -> Iterator[Leaf]:
        if node.leftChild < 0:
            yield Leaf(scales[tree_id] * node.prediction, conditions)
            return
        feature = node.split.featureIndex
        threshold = node.split.leftCategoriesOrThreshold[0]
        current = conditions.get(feature, Condition())
        left = nodes[tree_id, node.leftChild]
        right = nodes[tree_id, node.rightChild]
        row_weight = current.share / (left.rawCount + right.rawCount)
        left_condition = Condition(
            current.above, min(current.up_to, threshold), row_weight * left.rawCount
        )
        right_condition = Condition(
            max(current.above, threshold), current.up_to, row_weight * right.rawCount
        )
        yield from iter_leaves(tree_id, left, conditions | {feature: left_condition})
        yield from iter_leaves(tree_id, right, conditions | {feature: right_condition})

    return [
        leaf
        for tree_id in range(len(scales))
        for leaf in iter_leaves(tree_id, nodes[tree_id, 0], {})
    ]
