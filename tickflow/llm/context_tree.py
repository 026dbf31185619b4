"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), using DataFrames.

Each byte is split into eight binary decisions, identified by the preceding bits of that byte. Each
decision has its own tree over the preceding bytes. A node assigns its bits the Krichevsky-Trofimov
probability `Pe` and mixes it equally with its children: `Pw = (Pe + product of their Pw) / 2`. Both
depend only on counts, so the trees are built with one aggregation per level.

A gram is a byte and its `depth` preceding bytes, packed into a big-endian integer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.sources.workspace import materialize_to_parquet

_NODE_KEYS = ["context", "decision"]


def gram_log_probabilities(grams_df: DataFrame, depth: int) -> DataFrame:
    """Return `gram` and `log10_probability`, given each `gram` and its training count `learned`.

    This is the predictive probability of the gram's last byte, given its context and the training
    data. Unseen grams have a count of 0 and do not affect the model. A node has at most 256
    children, so none of the joins or aggregations here can have a hot key.
    """
    bit_index = F.explode(F.sequence(F.lit(0), F.lit(7))).alias("bit")
    decisions_df = grams_df.select("gram", "learned", bit_index).selectExpr(
        "gram",
        "learned",
        "shiftrightunsigned(gram, 8) AS context",
        "int(shiftright(gram & 255 | 256, bit + 1)) AS decision",
        "getbit(gram, bit) AS value",
    )
    ones = F.col("learned") * F.col("value")
    bit_counts = F.sum(F.col("learned") - ones).alias("zeros"), F.sum(ones).alias(
        "ones"
    )
    leaves_df = _with_kt_estimate(decisions_df.groupBy(*_NODE_KEYS).agg(*bit_counts))
    level_dfs = [
        materialize_to_parquet(
            leaves_df.withColumn("log_pw", F.col("log_pe")), "context-tree"
        )
    ]
    for context_length in reversed(range(depth)):
        level_dfs.insert(
            0,
            materialize_to_parquet(
                _aggregate_parents(level_dfs[0], context_length), "context-tree"
            ),
        )

    # Top-down pass: `rest` is the mixture weight not yet assigned to a node's ancestors.
    mixture_df = level_dfs[0].withColumns(
        {"zero": F.lit(0.0), "one": F.lit(0.0), "rest": F.lit(1.0)}
    )
    for context_length in range(depth):
        node_weight = F.exp(F.col("log_pe") - F.col("log_pw")) / 2
        parents_df = _mix(
            mixture_df, F.least(node_weight, F.lit(1.0))
        ).withColumnRenamed("context", "parent")
        children_df = level_dfs[context_length + 1].withColumn(
            "parent", _suffix(context_length)
        )
        mixture_df = children_df.join(parents_df, ["parent", "decision"])

    bit_probability = F.when(F.col("value") == 1, F.col("one")).otherwise(F.col("zero"))
    scored_df = decisions_df.join(_mix(mixture_df, F.lit(1.0)), _NODE_KEYS)
    return scored_df.groupBy("gram").agg(
        F.sum(F.log10(bit_probability)).alias("log10_probability")
    )


def _suffix(context_length: int) -> Column:
    return F.col("context").bitwiseAND(256**context_length - 1)


def _aggregate_parents(children_df: DataFrame, context_length: int) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("zeros", "ones", "log_pw"))
    grouped_by_parent = children_df.groupBy(
        _suffix(context_length).alias("context"), "decision"
    )
    parents_df = _with_kt_estimate(grouped_by_parent.agg(*sums))
    log_diff = F.abs(F.col("log_pe") - F.col("log_pw"))
    log_pw = F.greatest("log_pe", "log_pw") + F.log1p(F.exp(-log_diff)) - math.log(2)
    return parents_df.withColumn("log_pw", log_pw)


def _with_kt_estimate(nodes_df: DataFrame) -> DataFrame:
    zeros = F.col("zeros").cast("double")
    ones = F.col("ones").cast("double")
    log_pe = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    return nodes_df.withColumn(
        "log_pe", F.when(zeros + ones > 0, log_pe - math.log(math.pi)).otherwise(0.0)
    )


def _mix(nodes_df: DataFrame, node_weight: Column) -> DataFrame:
    """Mix in each node's next-bit estimate with a `node_weight` fraction of the remaining weight."""
    scale = F.col("rest") * node_weight / (F.col("zeros") + F.col("ones") + 1)
    return nodes_df.select(
        *_NODE_KEYS,
        (F.col("zero") + scale * (F.col("zeros") + 0.5)).alias("zero"),
        (F.col("one") + scale * (F.col("ones") + 0.5)).alias("one"),
        (F.col("rest") * (1 - node_weight)).alias("rest"),
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma to about 1e-11 via Stirling's series at `x + 8` and the recurrence."""
    z = x + 8
    inv_z_squared = 1 / (z * z)
    series = (
        1 / 12
        - inv_z_squared * (1 / 360 - inv_z_squared * (1 / 1260 - inv_z_squared / 1680))
    ) / z
    rising_factorial = math.prod(x + i for i in range(8))
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
