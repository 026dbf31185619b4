"""Statistical functions that remain well-defined and exact on zero-variance data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A standard deviation up to this fraction of the mean is treated as floating-point noise.
RELATIVE_STDDEV_TOLERANCE = 1e-9

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def has_variance(mean: Column | str, stddev: Column) -> Column:
    """Check whether the standard deviation exceeds floating-point noise relative to the mean."""
    return stddev > RELATIVE_STDDEV_TOLERANCE * F.abs(mean)


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, or 0 when the variance is negligible or undefined."""
    return F.when(
        has_variance(mean, stddev), F.try_divide(value - mean, stddev)
    ).otherwise(0.0)


def correlation(left: str, right: str) -> Column:
    """Aggregate: Pearson correlation, or null if either column is constant (`corr` would raise)."""
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(both_vary, F.try_divide(F.covar_pop(left, right), stddev_product))


def share(condition: Column) -> Column:
    """Aggregate: the fraction of rows that satisfy the condition."""
    return F.avg(condition.cast("int"))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
