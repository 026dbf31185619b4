"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with at least this fraction of the rows is hot. There are at most 1 / fraction hot keys.
_HOT_KEY_FRACTION = 0.001
_SALT_BUCKETS = 256


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a stored `lookup` table with few rows per key; `how` is left, inner or semi.

    A table within the session's `spark.sql.autoBroadcastJoinThreshold` is broadcast. Otherwise,
    one pass over `df` finds the hot keys, which are salted with a hash of `salt_by` to distribute
    their rows across tasks.
    """
    lookup = lookup.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    if _fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    key_hash = F.xxhash64(*keys)
    hot_hashes = (
        df.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    if not hot_hashes:
        return df.join(lookup, keys, how)
    is_hot = F.expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.when(is_hot, min(_SALT_BUCKETS, n_partitions)).otherwise(1).cast("long")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), n_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
