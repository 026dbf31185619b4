"""Feature and label tests on small series whose expected values can be computed by hand."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, make_df, to_pandas, collect_tuples
from tickflow import schemas
from tickflow.functions.trading import trade_columns
from tickflow.operators.features import build_feature_rows
from tickflow.operators.labels import build_monitoring_series, training_rows
from tickflow.settings import BarSettings, MonitorSettings, TradingSettings


def bars(spark, **means_by_symbol):
    rows = [
        (at(10 * step), symbol, float(mean))
        for symbol, series in means_by_symbol.items()
        for step, mean in enumerate(series, start=50)
    ]
    return make_df(spark, rows, schemas.BARS_SCHEMA)


@pytest.fixture(scope="module")
def features(spark):
    bars_df = bars(
        spark,
        ramp=range(1, 31),
        five=[1, 3, 2, 5, 4],
        flat=[0.1] * 30,
        zero=[0, 5, 6],
        dear=[2**40] * 5 + [2**40 + 2**-10],
    )
    return to_pandas(build_feature_rows(bars_df), "bar_time").groupby("symbol")


def test_window_frames_span_6_11_and_21_bars(features):
    last = features.get_group("ramp").iloc[-1]
    assert (last.ma1_mean_6, last.ma_short_10, last.ma1_mean_20) == (27.5, 25.0, 20.0)
    assert (last.ma1_std_6**2, last.ma1_std_20**2) == pytest.approx((3.5, 38.5))


def test_first_bar_and_last_three_are_incomplete(features):
    assert features.get_group("five").dropna()[
        ["ma1", "label_up3"]
    ].values.tolist() == [[3, 1]]


def test_constant_series_has_exactly_zero_stddev(features):
    flat = features.get_group("flat").iloc[1:]
    assert (flat.ma1_std_20 == 0).all() and (flat.ma_cross == 0).all()
    assert flat.zscore_6.isna().all()


def test_pct_change_requires_positive_previous_mean(features):
    assert features.get_group("zero").ma1_pct.fillna(-9).tolist() == pytest.approx(
        [-9, -9, 0.2]
    )


def test_zscore_keeps_precision_for_small_move_at_high_price(features):
    assert features.get_group("dear").zscore_6.iloc[-1] == pytest.approx(
        5 / 6**0.5, abs=1e-12
    )


def test_training_uses_numeric_features_and_excludes_future_columns(spark):
    bars_df = bars(spark, A=[1, 0, 2, 2]).selectExpr(
        "*",
        "1S AS small",
        "1.5BD AS exact",
        "double(NULL) AS hole",
        "'x' AS tag",
        "1 AS label_up3",
    )
    training_df = training_rows(bars_df, horizon=1)
    assert schemas.get_numeric_features(training_df) == [
        "ma1",
        "small",
        "exact",
        "hole",
    ]
    outcomes_df = training_df.select("ma1", "hole", "ret_fwd", "label")
    assert collect_tuples(outcomes_df, "ma1") == [(1, 0, -1, 0), (2, 0, 0, 0)]


def test_unlabelled_tail_is_dropped_by_default(spark):
    bars_df = bars(spark, A=range(10))
    settings = MonitorSettings()

    def get_labels(config):
        return to_pandas(
            build_monitoring_series(bars_df, config).own_rows(), "bar_time"
        ).label.tolist()

    assert get_labels(settings) == [1, 1, 1, 1]
    assert get_labels(replace(settings, keep_unlabelled_tail=True)) == [
        1,
        1,
        1,
        1,
        0,
        0,
        0,
    ]


def test_monitoring_supports_existing_label_and_custom_column_names(spark):
    bars_df = bars(spark, A=range(5)).selectExpr(
        "bar_time AS t", "ma1 AS close", "0 AS y"
    )
    series = build_monitoring_series(
        bars_df, MonitorSettings(time_column="t", price_column="close")
    )
    assert (
        collect_tuples(series.own_rows().select("symbol", "delta3", "label"))
        == [("all", 3, 0)] * 2
    )


@pytest.mark.parametrize("column", ["bar_time", "symbol", "ma1"])
def test_training_reports_missing_column(spark, column):
    with pytest.raises(ValueError, match=f"missing column.* {column};"):
        training_rows(bars(spark, A=[1]).drop(column))


def test_monitoring_requires_label_and_numeric_feature(spark):
    no_price_df = bars(spark, A=[1]).drop("ma1")
    with pytest.raises(ValueError, match="deriving a label"):
        build_monitoring_series(no_price_df)
    with pytest.raises(ValueError, match="numeric feature"):
        build_monitoring_series(no_price_df.withColumn("label", F.lit(1)))


def test_probability_at_threshold_triggers_trade_with_fee(spark):
    predictions_df = make_df(
        spark, [(0.6, 0.01), (0.599, 0.01)], "proba_up double, ret_fwd double"
    )
    trades_df = predictions_df.withColumns(trade_columns(0.6, 1.0)).select(
        "signal", "trade_pnl"
    )
    assert collect_tuples(trades_df) == [(1, pytest.approx(0.0099)), (0, 0)]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (BarSettings, {"slide_s": 7}),
        (BarSettings, {"lateness_s": -1}),
        (TradingSettings, {"threshold": 60}),
        (TradingSettings, {"horizon": 0}),
        (MonitorSettings, {"log_every": 0}),
    ],
)
def test_invalid_settings_are_rejected(kind, values):
    with pytest.raises(ValueError, match=next(iter(values))):
        kind(**values)
