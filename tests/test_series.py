"""Test that sliced window operations match a single window over the full series."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import START, assert_same_rows, make_df, collect_tuples
from tickflow.operators.components import find_component_roots
from tickflow.operators.overlap import sum_pairwise_products
from tickflow.operators.series import SLICE, Series


@pytest.fixture(scope="module")
def rows(session_with):
    """Return bars with zero, one or many rows per day, skewed towards one symbol."""
    rng = Random(3)
    bars = [
        (
            symbol,
            START + timedelta(days=day, minutes=minute),
            rng.choice([None, 1.0, -2.5, 4.0]),
        )
        for symbol, days in (("HOT", 30), ("B", 6), ("", 1))
        for day in range(days)
        for minute in range(rng.choice([0, 1, 1, 2, 30]))
    ]
    spark = session_with({"spark.sql.adaptive.coalescePartitions.enabled": False})
    return make_df(spark, bars, "symbol string, bar_time timestamp, x double")


@pytest.fixture(scope="module", params=["by_day", "by_range"])
def series(request, rows):
    return getattr(Series, request.param)(rows, ["symbol"], ["bar_time"])


def whole():
    return Window.partitionBy("symbol").orderBy("bar_time")


def test_lag_and_lead_span_any_number_of_slices(series, rows):
    windowed = series.with_neighbours(7, 4).with_functions(
        a="lag(bar_time, 7)", b="lead(bar_time, 4)"
    )
    expected = {
        "a": F.lag("bar_time", 7).over(whole()),
        "b": F.lead("bar_time", 4).over(whole()),
    }
    assert_same_rows(windowed.own_rows(), rows.withColumns(expected))


def test_running_sums(series, rows):
    x = F.zeroifnull("x")
    expected = rows.withColumn("total", F.sum(x).over(whole()))
    assert_same_rows(series.with_running_sums(total=x).own_rows(), expected)


def test_forward_fill(series, rows):
    expected = rows.withColumn("known", F.last("x", ignorenulls=True).over(whole()))
    assert_same_rows(series.with_last_known(known=F.col("x")).own_rows(), expected)


def test_duplicate_timestamps_are_distributed_across_slices(rows):
    skewed_df = rows.sparkSession.range(4000).selectExpr(
        "'HOT' AS symbol", "0 AS time", "id"
    )
    slice_counts_df = (
        Series.by_range(skewed_df, ["symbol"], ["time", "id"])
        .rows.groupBy(SLICE)
        .count()
    )
    assert max(size for _, size in collect_tuples(slice_counts_df)) < 1000


def test_connected_components_resolve_long_chains(spark):
    chain = list(range(40))
    Random(5).shuffle(chain)
    edges_df = make_df(
        spark, [*zip(chain, chain[1:]), (50, 51), (51, 50), (60, 60)], "a int, b int"
    )
    assert dict(collect_tuples(find_component_roots(edges_df))) == dict.fromkeys(
        range(1, 40), 0
    ) | {51: 50}


def test_tiled_pairwise_products_count_each_pair_once(spark):
    rng = Random(2)
    records = [
        (m, t // 4, t, rng.random()) for m in range(9) for t in rng.sample(range(8), 3)
    ]
    df = make_df(spark, records, "member int, period int, moment int, x double")
    sums_df = sum_pairwise_products(
        df, "member", ["period"], "moment", {"xx": ("x", "x")}, tile_members=2
    )
    expected = (
        df.toDF("a", "period", "moment", "x")
        .join(df.toDF("b", "period", "moment", "y"), "moment")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.expr("count(*) AS n_common"), F.expr("sum(x * y) AS xx"))
    )
    assert_same_rows(sums_df, expected)
