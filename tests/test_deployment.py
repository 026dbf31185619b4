"""Test cluster deployment requirements: shared storage, connectors and query plans."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, at, make_df, from_sql, collect_tuples
from tickflow.models.online import with_learned_until
from tickflow.operators import components
from tickflow.operators.archive import deduplicate_bars, cast_bar_columns
from tickflow.operators.bars import with_known_bar
from tickflow.operators.features import build_feature_table
from tickflow.operators.joins import join_lookup
from tickflow.operators.labels import build_monitoring_series, training_rows
from tickflow.operators.positions import non_overlapping_trades
from tickflow.operators.price_log import reconcile
from tickflow.operators.probes import only_probes, without_probes
from tickflow.operators.series import Series
from tickflow.plans import archive, experiments, feed, inputs, market
from tickflow.session import object_store_conf
from tickflow.settings import StreamSettings
from tickflow.sources import topic
from tickflow.sources.tables import read_bar_folder, table_path
from tickflow.sources.workspace import new_shared_path


def final_plan(df, capsys, mode="simple"):
    df.collect()
    df.explain(mode)
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture
def training(spark, data_dirs):
    raw_bars_df = read_bar_folder(spark, table_path(data_dirs["odd"], "raw_bars"))
    return training_rows(
        build_feature_table(deduplicate_bars(cast_bar_columns(raw_bars_df)))
    )


def test_archive_is_scanned_and_features_are_computed_once(training, capsys):
    plan = final_plan(training, capsys)
    assert plan.count("FileScan") == 1 and plan.count("Generate inline") == 2
    assert "SinglePartition" not in plan


def test_feature_codegen_stays_below_jit_method_size_limit(training, capsys):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", final_plan(training, capsys, "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


def test_constraint_propagation_on_features_is_bounded(spark, data_dirs):
    df = build_monitoring_series(inputs.features(spark, data_dirs["odd"])).own_rows()
    renamed_df = df.withColumnsRenamed(
        {name: f"new_{name}" for name in df.columns[:12]}
    )
    assert renamed_df._jdf.queryExecution().analyzed().validConstraints().size() < 500


def test_predicate_pushdown_and_column_pruning(spark, data_dirs, capsys):
    def get_query_plan(query):
        return final_plan(query(spark, data_dirs["odd"]), capsys)

    assert "PushedFilters: [In(file_id" in get_query_plan(archive.inspect_bar_files)
    assert "msg_key" not in get_query_plan(feed.lateness_sweep)
    assert "decision_id" not in get_query_plan(experiments.calibration_table)


@pytest.fixture(scope="module")
def half_copies(session_with):
    """Return skewed rows usable as ticks, log lines or probes. Half are the same observation."""
    spark = session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    return spark.range(20_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS msg_id",
        "xxhash64(id) AS line_id",
        "timestamp_seconds(id % 2 * id) AS ts",
        "ts AS arrived_at",
        "ts AS sent_at",
        "string(id % 2) AS symbol",
        "1D AS price",
        "'1.00' AS price_text",
        "string(ts) AS line_text",
    )


@pytest.mark.parametrize(
    "join",
    [
        with_known_bar,
        lambda df: reconcile(df.select("line_id", "ts", "symbol", "price"), df),
        lambda df: without_probes(df.select("line_id", "line_text"), df),
        lambda df: only_probes(df.select("line_id", "line_text"), df),
        lambda df: with_learned_until(
            df.selectExpr("msg_id", "line_text AS symbol"),
            df.selectExpr(
                "string(msg_id) AS symbol", "struct(ts AS learned_until) AS model"
            ),
        ),
    ],
    ids=[
        "with_known_bar",
        "reconcile",
        "without_probes",
        "only_probes",
        "with_learned_until",
    ],
)
def test_hot_key_triggers_aqe_skew_join(join, half_copies, capsys):
    assert "skew=true" in final_plan(join(half_copies), capsys)


def test_join_lookup_spreads_hot_key_across_partitions(session_with):
    spark = session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(9000).withColumn("key", F.expr("if(id % 3 > 0, 7, id)"))
    lookup_df = spark.range(0, 9000, 7).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], "id")
    assert sorted(collect_tuples(joined_df)) == sorted(
        collect_tuples(skewed_df.join(lookup_df, "key", "left"))
    )
    assert (
        max(
            size
            for _, size in collect_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 4000
    )


@pytest.mark.parametrize(
    "star, edge",
    [
        (
            components._large_star,
            ["id + 9000 AS node", "if(id % 2 = 0, 0, id) AS root"],
        ),
        (
            components._small_star,
            ["if(id % 2 = 0, 0, id) + 9000 AS node", "id AS root"],
        ),
    ],
    ids=["large_star", "small_star"],
)
def test_high_degree_node_edges_are_split_across_partitions(star, edge, half_copies):
    edges_df = half_copies.sparkSession.range(9000, numPartitions=8).selectExpr(*edge)
    # Collect full rows because Spark would eliminate the join if they were only counted.
    rows = collect_tuples(star(edges_df).select("*", F.spark_partition_id()))
    partition_sizes = Counter(partition_id for *_, partition_id in rows).values()
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 9000 / 3


def test_feed_health_scans_topic_once(spark, data_dirs, capsys):
    assert (
        final_plan(feed.feed_health(spark, data_dirs["odd"]), capsys).count("FileScan")
        == 1
    )


def test_shared_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_shared_path(spark, "anything")


def test_shared_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_object_store_ssl_follows_endpoint_scheme():
    ssl_key = "spark.hadoop.fs.s3a.connection.ssl.enabled"
    assert object_store_conf("http://store.example")[ssl_key] == "false"
    assert object_store_conf("https://store.example")[ssl_key] == "true"


def test_open_topic_parses_addresses():
    assert topic.open_topic(
        "kafka://a:1,b:2/ticks?maxOffsetsPerTrigger=9"
    ).read_options == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "ticks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }
    assert topic.open_topic("/lake/ticks") == topic.FolderTopic("/lake/ticks")
    with pytest.raises(ValueError, match="kafka://host"):
        topic.open_topic("kafka://a:1")


def test_kafka_stream_limits_offsets_per_trigger(spark):
    kafka_topic = topic.open_topic("kafka://a:1/ticks")
    options = kafka_topic.stream_options(spark, StreamSettings("", intake_records=7))
    assert options["maxOffsetsPerTrigger"] == "7"
    assert "maxOffsetsPerTrigger" in kafka_topic.stream_options(
        spark, StreamSettings("")
    )


def test_reading_does_not_modify_session_config(session_with, data_dirs):
    spark = session_with({})
    original_conf = spark.conf.getAll
    inputs.ticks(spark, data_dirs["odd"])
    assert spark.conf.getAll == original_conf


def test_trade_selection_uses_bounded_slices(spark, data_dirs, monkeypatch):
    original_map_slices = Series.map_slices
    slice_sizes = []

    def spy_map_slices(series, *args):
        slice_sizes.append(
            series.summaries(n=F.count("*")).select(F.max("n")).first()[0]
        )
        return original_map_slices(series, *args)

    monkeypatch.setattr(Series, "map_slices", spy_map_slices)
    trades_df = non_overlapping_trades(
        inputs.traded_decisions(spark, data_dirs["odd"]), span=4
    )
    assert_same_rows(trades_df, from_sql("non_overlapping_trades", data_dirs["odd"]))
    assert slice_sizes and max(slice_sizes) <= 4


def test_correlation_preaggregates_pair_sums_by_month_before_shuffle(
    spark, data_dirs, capsys
):
    plan = final_plan(market.symbol_correlation(spark, data_dirs["odd"]), capsys)
    downstream, _, upstream = plan.partition("FlatMapGroupsInArrow")
    assert "partial_sum" in downstream.rpartition("Exchange")[2]
    assert re.findall(r"(\w+)#", re.search(r"Exchange.*", upstream)[0]) == [
        "month",
        "low",
        "high",
    ]


def test_kafka_record_conversion_round_trips(spark):
    records = [(b"A", b"1,A,2", partition, 7, at(0)) for partition in (0, 1)]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = topic.from_kafka_records(make_df(spark, records, schema))
    assert len({row[0] for row in collect_tuples(messages_df)}) == 2
    assert collect_tuples(topic.to_kafka_records(messages_df)) == [("A", b"1,A,2")] * 2
