"""Feature statistics: distributions, label correlation and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.columns import alias_columns
from tickflow.functions.statistics import QUANTILE_ACCURACY, correlation, has_variance
from tickflow.functions.times import month_start
from tickflow.operators.series import Series
from tickflow.schemas import FEATURES
from tickflow.sources.workspace import materialize

SCALE_FREE_FEATURES = ("ma1_pct", "zscore_6", "vol_20")


def _unpivot_features(**values: Column) -> Column:
    """Return a generator expression that unpivots columns into (`feature`, `value`) rows."""
    structs = [
        F.struct(*alias_columns(feature=F.lit(name), value=value))
        for name, value in values.items()
    ]
    return F.inline(F.array(*structs))


def profile_features(
    training_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's moments, range and label correlation per symbol."""
    values = _unpivot_features(
        **{name: F.col(name).cast("double") for name in features}
    )
    stddev = F.stddev_pop("value")
    is_non_constant = has_variance(F.avg("value"), stddev)
    return (
        training_df.select("symbol", "label", values)
        .groupBy("symbol", "feature")
        .agg(
            F.count("*").alias("n"),
            F.avg("label").alias("up_share"),
            F.avg("value").alias("mean_value"),
            F.when(is_non_constant, stddev).otherwise(0.0).alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.when(is_non_constant, correlation("value", "label")).alias("label_corr"),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of each feature across all symbols."""
    values = _unpivot_features(
        **{name: F.col(name).cast("double") for name in features}
    )
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        df.select(values)
        .groupBy("feature")
        .agg(*alias_columns(n=F.count("*"), estimate=estimates))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("feature", "n", F.inline(F.arrays_zip("pct", "estimate")))
        .select("feature", "pct", "n", "estimate")
    )


def compute_drift(
    df: DataFrame, features: Sequence[str] = SCALE_FREE_FEATURES, bins: int = 10
) -> DataFrame:
    """Compute the monthly population stability index (PSI) of each feature.

    The first calendar year is the baseline.
    """
    values = materialize(
        df.select(
            month_start("bar_time").alias("month_start"),
            *[F.round(name, 7).alias(name) for name in features],
        )
    )
    in_baseline = (
        F.year("month_start") == values.select(F.min(F.year("month_start"))).first()[0]
    )
    unpivoted = values.select(
        "month_start", _unpivot_features(**{f: F.col(f) for f in features})
    )

    edges = _compute_quantile_edges(unpivoted.where(in_baseline), bins).collect()
    bin_indices = {
        name: sum(
            (
                (F.col(name) > edge.value).cast("int")
                for edge in edges
                if edge.feature == name
            ),
            start=F.lit(0),
        )
        for name in features
    }
    bin_columns = [f"bin_{i}" for i in range(bins)]
    monthly_counts = (
        values.select("month_start", _unpivot_features(**bin_indices))
        .groupBy("feature", "month_start")
        .agg(
            F.count("*").alias("n"),
            *[
                F.count_if(F.col("value") == i).alias(name)
                for i, name in enumerate(bin_columns)
            ],
        )
    )

    def smoothed_proportions(counts: list[Column], total: Column) -> Column:
        return F.array(*[(count + 0.5) / (total + 0.5 * bins) for count in counts])

    baseline = (
        monthly_counts.where(in_baseline)
        .groupBy("feature")
        .agg(
            smoothed_proportions(
                [F.sum(name) for name in bin_columns], F.sum("n")
            ).alias("expected")
        )
    )
    observed = smoothed_proportions([F.col(name) for name in bin_columns], F.col("n"))
    terms = F.zip_with(
        observed, "expected", lambda obs, exp: (obs - exp) * F.ln(obs / exp)
    )
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return monthly_counts.join(baseline, "feature").select(
        "feature", "month_start", "n", psi.alias("psi")
    )


def _compute_quantile_edges(unpivoted: DataFrame, bins: int) -> DataFrame:
    """Compute the `bins` - 1 exact edges that split each feature into equal-frequency bins."""
    counts = unpivoted.groupBy("feature", "value").agg(F.count("*").alias("n"))
    series = Series.by_range(counts, ["feature"], ["value"])
    # Small enough to broadcast: one row per feature.
    totals = F.broadcast(series.rows.groupBy("feature").agg(F.sum("n").alias("size")))
    ranked = (
        series.with_running_sums(last_rank=F.col("n"))
        .own_rows()
        .join(totals, "feature")
    )

    def count_edges_up_to(rank: str) -> Column:
        return F.expr(f"least(({rank}) * {bins} div size, {bins - 1})")

    n_edges = (
        count_edges_up_to("last_rank") - count_edges_up_to("last_rank - n")
    ).cast("int")
    return ranked.select(
        "feature", F.explode(F.array_repeat("value", n_edges)).alias("value")
    )
