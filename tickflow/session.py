"""Creating and configuring the Spark session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep compiled code across micro-batches and restarted streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Streaming state outgrows the heap on a cluster; in local mode the default state store is faster.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tickflow",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `conf`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in (
        _local_mode_conf(spark) if is_local(spark) else ROCKSDB_STATE_CONF
    ).items():
        spark.conf.set(key, spark.conf.get(key, None) or value)
    return spark


def _local_mode_conf(spark: SparkSession) -> dict[str, str]:
    """Return config that uses one shuffle partition per core and parallelizes even small inputs.

    Directories are listed on the driver, since a parallel listing job only pays off on a cluster.
    """
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }


def object_store_conf(endpoint: str) -> dict[str, str]:
    """Return config that points `s3a://` paths at an S3-compatible object store.

    Credentials are left to the S3A provider chain, so they never appear in a job's config.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": (
            "false" if endpoint.startswith("http://") else "true"
        ),
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, the only setting results depend on. All readers call this."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
