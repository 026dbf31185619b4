"""Online trainers for trading and monitoring, and the experiments built on them.

The feature table is scanned more than once, so it should be read from storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.columns import alias_columns, alias_sql_exprs
from tickflow.functions.statistics import share
from tickflow.functions.trading import is_correct_prediction, trade_columns
from tickflow.models.learner import Head
from tickflow.models.online import OnlineTraining, filter_unlearned_rows
from tickflow.models.stretches import Stretches
from tickflow.operators import labels
from tickflow.operators.decisions import summarize_results
from tickflow.operators.scoring import build_accuracy_log
from tickflow.schemas import FUTURE_COLUMNS, column_names, get_numeric_features
from tickflow.settings import MonitorSettings, TradingSettings

DECISION_SCHEMA = (
    "bar_time timestamp, symbol string, n_learned bigint, proba_up double, "
    "signal int, y_true int, ret_fwd double, trade_pnl double"
)


def train_trading_model(
    features: DataFrame,
    settings: TradingSettings,
    saved_models: DataFrame | None = None,
) -> OnlineTraining:
    """Train the trading model on feature rows that `saved_models` have not been trained on."""

    def split_unlearned_rows(df: DataFrame) -> Stretches:
        return Stretches.of(filter_unlearned_rows(df, saved_models))

    return train_on_labelled_rows(
        labels.build_training_series(features, settings.horizon, split_unlearned_rows),
        settings,
        saved_models,
    )


def train_on_labelled_rows(
    series: Stretches, settings: TradingSettings, saved_models: DataFrame | None = None
) -> OnlineTraining:
    """Train the trading model on rows that already have a `label` column."""
    heads = [Head(rate=settings.learning_rate)]
    feature_names = get_numeric_features(series.own_rows())
    return OnlineTraining(
        series, feature_names, heads, settings.label_delay, saved_models
    )


def predictions_to_decisions(
    training: OnlineTraining, settings: TradingSettings
) -> DataFrame:
    """Return each prediction of a trading model with its signal and trade PnL."""
    return (
        training.predictions("label", "ret_fwd")
        .withColumnRenamed("label", "y_true")
        .withColumns(trade_columns(settings.threshold, settings.fee_bps))
        .select(*column_names(DECISION_SCHEMA))
    )


def build_trading_decisions(
    features: DataFrame, settings: TradingSettings = TradingSettings()
) -> DataFrame:
    """Label the features, run test-then-train learning and derive trading decisions."""
    return predictions_to_decisions(
        train_trading_model(features, settings), settings
    ).drop("n_learned")


def compute_monitoring_hits(
    features: DataFrame, settings: MonitorSettings = MonitorSettings()
) -> DataFrame:
    """Run the monitoring trainer; `hit` flags correct predictions, `n` numbers them per symbol."""
    series = labels.build_monitoring_series(features, settings, Stretches.of)
    predictions = OnlineTraining(
        series, get_numeric_features(series.own_rows())
    ).predictions("label")
    hit_columns = alias_columns(
        n=F.col("n_learned") + 1,
        hit=is_correct_prediction("proba_up", "label").cast("int"),
    )
    return predictions.select("bar_time", "symbol", *hit_columns)


def compute_training_progress(
    features: DataFrame, settings: MonitorSettings = MonitorSettings()
) -> DataFrame:
    """Compute the monitoring trainer's accuracy per symbol at each log step and the final row."""
    hits = compute_monitoring_hits(features, settings)
    return build_accuracy_log(hits, settings.rolling_window, settings.log_every)


def horizon_sweep(
    features: DataFrame,
    horizons: Sequence[int] = (3, 6, 12),
    rates_permille: Sequence[int] = (1, 10, 30),
    settings: TradingSettings = TradingSettings(),
) -> DataFrame:
    """Summarize trading results per symbol, label horizon and learning rate.

    All models train in a single pass. Rows with no label for a longer horizon come last in their
    series, so training on their placeholder labels never affects an evaluated prediction.
    """
    feature_names = get_numeric_features(features)
    returns = {f"ret_{horizon}": labels.forward_return(horizon) for horizon in horizons}
    targets = {
        f"label_{horizon}": f"if(ret_{horizon} > 0, 1, 0)" for horizon in horizons
    }
    series = (
        labels.with_lead_bars(Stretches.of(features), horizons)
        .with_columns(**returns)
        .where(F.col(f"ret_{min(horizons)}").isNotNull())
        .select(
            "bar_time", "symbol", *feature_names, *returns, *alias_sql_exprs(**targets)
        )
    )
    grid = list(product(horizons, rates_permille))
    heads = [
        Head(f"proba_{horizon}_{rate}", f"label_{horizon}", rate / 1000)
        for horizon, rate in grid
    ]
    prediction_structs = [
        F.struct(
            *alias_columns(
                horizon=F.lit(horizon),
                rate_permille=F.lit(rate),
                proba_up=F.col(head.output),
                ret_fwd=F.col(f"ret_{horizon}"),
            )
        )
        for (horizon, rate), head in zip(grid, heads)
    ]
    decisions = (
        OnlineTraining(series, feature_names, heads)
        .predictions(*returns)
        .select("symbol", F.inline(F.array(*prediction_structs)))
        .where(F.col("ret_fwd").isNotNull())
        .withColumn("y_true", labels.direction_label(F.col("ret_fwd")))
        .withColumns(trade_columns(settings.threshold, settings.fee_bps))
    )
    return summarize_results(decisions, ["symbol", "horizon", "rate_permille"])


def audit_leakage(
    features: DataFrame, settings: MonitorSettings = MonitorSettings()
) -> DataFrame:
    """Compare the monitoring trainer's accuracy with and without look-ahead features."""
    series = labels.build_monitoring_series(features, settings, Stretches.of)
    feature_names = [*get_numeric_features(series.own_rows()), *FUTURE_COLUMNS]
    heads = [Head("proba_clean", ignores=FUTURE_COLUMNS), Head("proba_leaky")]
    return (
        OnlineTraining(series, feature_names, heads)
        .predictions("label")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n"),
            share(is_correct_prediction("proba_clean", "label")).alias("acc_clean"),
            share(is_correct_prediction("proba_leaky", "label")).alias("acc_leaky"),
            F.greatest(F.avg("label"), F.avg(1 - F.col("label"))).alias(
                "majority_share"
            ),
        )
    )
