"""Jobs that process the logs of previous experiment runs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.functions.times import format_iso_time, period_start
from tickflow.jobs import Report, report
from tickflow.operators.decisions import enrich_decisions
from tickflow.sources import folders
from tickflow.sources.csv_logs import csv_writer, read_csv, run_name
from tickflow.sources.tables import read_parquet


def export_decisions(
    spark: SparkSession, logs: str, run_settings: str, output: str
) -> Report:
    """Export decisions as CSV partitioned by run, applying each run's threshold and fee."""
    runs_df = read_parquet(spark, run_settings, schemas.EXPERIMENT_RUNS_SCHEMA)
    run_name_col = run_name(F.col("started_at"), F.col("threshold"), F.col("fee_bps"))
    runs_df = runs_df.withColumn("run", F.concat_ws("_", "run_id", run_name_col))
    decisions_df = enrich_decisions(
        read_parquet(spark, logs, schemas.DECISION_LOGS_SCHEMA), runs_df
    ).select(
        "decision_id",
        "run_id",
        format_iso_time(period_start("bar_time", 1)).alias("iso_time"),
        "symbol",
        "proba_up",
        "signal",
        "y_true",
        "ret_fwd",
        "trade_pnl",
        "run",
    )
    writer = (
        csv_writer(decisions_df)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy("run").save(folders.make_folder(spark, output))
    return report(
        "export_decisions", read_csv(spark, output, decisions_df.schema).drop("run")
    )
