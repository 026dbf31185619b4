"""Build forward labels and training datasets."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.columns import are_defined, alias_columns, alias_sql_exprs
from tickflow.functions.times import add_seconds
from tickflow.operators.series import Series
from tickflow.schemas import get_numeric_features, require_columns
from tickflow.settings import BarSettings, MonitorSettings, TradingSettings

# Symbol assigned to single-series input that has no symbol column.
DEFAULT_SYMBOL = "all"

_DELTA_STEPS = (1, 3)

# Partitions rows into slices, e.g. `Series.by_day`. Trainers pass their own slicer so that
# labelling and training share one shuffle.
Slicer = Callable[..., Series]


def with_lead_bars(series: Series, horizons: Sequence[int]) -> Series:
    """Add `partner_<h>`: the time and mean of the symbol's bar `h` rows ahead, or null if none."""
    lead_exprs = {
        f"partner_{horizon}": f"lead(struct(bar_time, ma1), {horizon})"
        for horizon in horizons
    }
    padded = series.with_neighbours(after=max(horizons))
    return padded.with_functions(**lead_exprs).without_neighbours()


def forward_return(horizon: int) -> Column:
    """Compute the return over `horizon` bars; null if there is no lead bar or `ma1` is 0."""
    return F.try_divide(f"partner_{horizon}.ma1", "ma1") - 1


def direction_label(ret_fwd: Column) -> Column:
    """Return 1 for a positive forward return and 0 for a zero or negative one."""
    return (ret_fwd > 0).cast("int")


def build_forward_labels(
    series: DataFrame,
    horizons: Sequence[int] = (3, 6),
    settings: BarSettings = BarSettings(),
) -> DataFrame:
    """Compute the forward return, direction label and lead bar close time per bar and horizon."""
    labels = [
        F.struct(
            *alias_columns(
                horizon=F.lit(horizon),
                ma1_fwd=F.col(f"partner_{horizon}.ma1"),
                ret_fwd=forward_return(horizon),
                label=direction_label(forward_return(horizon)),
                known_at=add_seconds(
                    f"partner_{horizon}.bar_time", settings.closes_after_s
                ),
            )
        )
        for horizon in horizons
    ]
    return (
        with_lead_bars(Series.by_day(series), horizons)
        .own_rows()
        .select("symbol", "bar_time", F.inline(F.array(*labels)))
        .where(F.col("ret_fwd").isNotNull())
    )


def training_rows(
    features: DataFrame, horizon: int = TradingSettings.horizon
) -> DataFrame:
    """Build the trading trainer's input: leakage-free features, return, label and label time."""
    return build_training_series(features, horizon).own_rows()


def build_training_series(
    features: DataFrame, horizon: int, slicer: Slicer = Series.by_day
) -> Series:
    """Like `training_rows`, but keep the slices created by `slicer`."""
    require_columns(features, ["bar_time", "symbol", "ma1"], "training")
    typed = features.withColumn("ma1", F.col("ma1").try_cast("double"))
    feature_names = get_numeric_features(typed)
    df = typed.select(
        F.col("bar_time").cast("timestamp"),
        F.col("symbol").cast("string"),
        *feature_names,
    )
    ret_fwd = forward_return(horizon)
    return (
        with_lead_bars(slicer(df.dropna(subset=["bar_time", "symbol"])), [horizon])
        .where(ret_fwd.isNotNull())
        .with_columns(ret_fwd=ret_fwd, label=direction_label(ret_fwd))
        .select(
            "bar_time",
            "symbol",
            *alias_sql_exprs(
                **{name: f"coalesce(`{name}`, 0)" for name in feature_names}
            ),
            "ret_fwd",
            "label",
            f"partner_{horizon}.bar_time AS label_time",
        )
    )


def build_monitoring_series(
    features: DataFrame,
    settings: MonitorSettings = MonitorSettings(),
    slicer: Slicer = Series.by_day,
) -> Series:
    """Build the monitoring trainer's input: complete rows with a `label` and recent price deltas.

    An existing `label` or `y` column is used as is; otherwise the label is whether the price is
    higher `horizon` rows later. The time and symbol columns are renamed to `bar_time` and `symbol`.
    """
    time_column = settings.stored_names(features.columns)["bar_time"]
    require_columns(features, [time_column], "training")
    label_column = next(
        (name for name in ("label", "y") if name in features.columns), None
    )
    if label_column is None:
        require_columns(features, [settings.price_column], "deriving a label")

    has_symbol = settings.symbol_column in features.columns
    symbol = F.col(settings.symbol_column) if has_symbol else F.lit(DEFAULT_SYMBOL)
    df = features.select(
        F.col(time_column).cast("timestamp").alias("bar_time"),
        symbol.cast("string").alias("symbol"),
        *features.drop(
            time_column, settings.symbol_column, "bar_time", "symbol"
        ).columns,
    ).dropna(subset=["bar_time", "symbol"])
    if not get_numeric_features(df):
        raise ValueError("training needs at least one numeric feature column")

    if settings.price_column in df.columns:
        series = slicer(df, order=["bar_time", settings.price_column])
        series = _with_price_moves(series, settings, derive_label=label_column is None)
    else:
        series = slicer(df)
    labelled = series.with_columns(label=F.col(label_column or "label").try_cast("int"))
    return labelled.where(
        are_defined(["label", *get_numeric_features(labelled.own_rows())])
    )


def _with_price_moves(
    series: Series, settings: MonitorSettings, derive_label: bool
) -> Series:
    price = F.col(settings.price_column)
    padded = series.with_neighbours(max(_DELTA_STEPS), settings.horizon)
    columns = {
        f"delta{step}": price - F.lag(price, step).over(padded.window)
        for step in _DELTA_STEPS
    }
    if derive_label:
        label = (F.lead(price, settings.horizon).over(padded.window) > price).cast(
            "int"
        )
        columns["label"] = (
            F.zeroifnull(label) if settings.keep_unlabelled_tail else label
        )
    return padded.with_columns(**columns).without_neighbours()
