"""The CSV dialect of the price and decision logs."""

from __future__ import annotations

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow.session import configure_session
from tickflow.sources.tables import BATCH_COLUMN

# Standard CSV that round-trips strings unchanged: Spark would otherwise trim whitespace on write
# and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that produces one file per task, each with a header."""
    return rows.write.format("csv").options(**_CSV_OPTIONS)


def csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Return a reader for files written by `csv_writer`."""
    return (
        configure_session(spark)
        .read.schema(schema)
        .options(multiLine="true", **_CSV_OPTIONS)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read `csv_writer` output. Logs have no null strings, so blank fields become empty strings."""
    return csv_reader(spark, schema).csv(path).drop(BATCH_COLUMN, "append").fillna("")


def run_name(started_at: Column, threshold: Column, fee_bps: Column) -> Column:
    """Build the name that identifies a run's folder, such as `20200107_212828_th60_bps1`."""

    def format_compact(number: Column) -> Column:
        return F.call_function("format_number", number, F.lit("0.####"))

    return F.format_string(
        "%s_th%s_bps%s",
        F.date_format(started_at, "yyyyMMdd_HHmmss"),
        format_compact(threshold * 100),
        format_compact(fee_bps),
    )
