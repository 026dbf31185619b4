"""Bounded feature scaling for models shared by symbols with different price levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.schemas import FEATURES

_PRICE_LEVEL_FEATURES = (
    "ma1",
    "ma1_prev",
    "ma1_mean_6",
    "ma1_mean_20",
    "ma_short_10",
    "ma_long_20",
)
_PRICE_DIFF_FEATURES = ("ma1_diff", "ma1_std_6")
_PERCENT = 100
_CLIP_LIMIT = 4.0


def scale_free_features() -> dict[str, Column]:
    """Return features normalized by each row's recent volatility and clipped to limit outliers.

    Scaling uses only the current row, so it cannot leak data from other rows.
    """
    rolling_std = F.col("ma1_std_20")
    mean_price = sum(F.col(name) for name in _PRICE_LEVEL_FEATURES) / len(
        _PRICE_LEVEL_FEATURES
    )
    scaled = {
        **{
            name: F.try_divide(F.col(name) - mean_price, rolling_std)
            for name in _PRICE_LEVEL_FEATURES
        },
        **{name: F.try_divide(name, rolling_std) for name in _PRICE_DIFF_FEATURES},
        "ma1_std_20": _PERCENT * F.try_divide(rolling_std, F.abs(mean_price)),
        "ma1_pct": F.try_divide("ma1_pct", "vol_20"),
        "vol_20": _PERCENT * F.col("vol_20"),
        "zscore_6": F.col("zscore_6"),
        "ma_cross": F.col("ma_cross") - 0.5,
    }
    return {
        name: F.least(
            F.greatest(F.zeroifnull(scaled[name]), F.lit(-_CLIP_LIMIT)),
            F.lit(_CLIP_LIMIT),
        )
        for name in FEATURES
    }
