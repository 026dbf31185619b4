"""Table schemas and validation of input columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

TICK_MESSAGES_SCHEMA = (
    "msg_id bigint, arrived_at timestamp, msg_key string, payload binary"
)
TICKER_RESPONSES_SCHEMA = (
    "poll_id bigint, polled_at timestamp, symbol string, http_status int, body string"
)
PRICE_LOG_SCHEMA = "line_id bigint, line_text string"
PRICE_LOG_CSV_SCHEMA = "timestamp string, symbol string, price string"
SMOKE_PROBES_SCHEMA = (
    "probe_id bigint, sent_at timestamp, symbol string, price_text string"
)
BARS_SCHEMA = "bar_time timestamp, symbol string, ma1 double"
RAW_BARS_SCHEMA = f"{BARS_SCHEMA}, file_id bigint"
BAR_FILES_SCHEMA = (
    "file_id bigint, file_name string, size_bytes bigint, written_at timestamp"
)
DECISION_LOGS_SCHEMA = (
    "decision_id bigint, run_id bigint, bar_time timestamp, symbol string, "
    "proba_up double, y_true int, ret_fwd double"
)
EXPERIMENT_RUNS_SCHEMA = (
    "run_id bigint, started_at timestamp, horizon int, threshold double, fee_bps double"
)

# Feature table columns, in order: first the features available at bar time, then the
# forward-looking columns, which would leak future data and must never be used as model inputs.
FEATURES = (
    "ma1",
    "ma1_prev",
    "ma1_diff",
    "ma1_pct",
    "ma1_mean_6",
    "ma1_std_6",
    "ma1_mean_20",
    "ma1_std_20",
    "zscore_6",
    "vol_20",
    "ma_short_10",
    "ma_long_20",
    "ma_cross",
)
FUTURE_COLUMNS = ("ma1_fwd3", "label_up3")
FEATURE_VALUES = (*FEATURES, *FUTURE_COLUMNS)
FEATURE_COLUMNS = ("bar_time", "symbol", *FEATURE_VALUES)
FEATURE_ROWS_SCHEMA = "bar_time timestamp, symbol string, " + ", ".join(
    f"{name} {'int' if name == 'ma_cross' else 'double'}" for name in FEATURES
)
FEATURE_TABLE_SCHEMA = f"{FEATURE_ROWS_SCHEMA}, ma1_fwd3 double, label_up3 int"
TRAINING_ROWS_SCHEMA = (
    f"{FEATURE_ROWS_SCHEMA}, ret_fwd double, label int, label_time timestamp"
)

LABEL_COLUMNS = ("ma1_fwd", "ret_fwd", "label", "y")


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string. Nested types are not supported."""
    return [field.split()[0] for field in schema.split(",")]


def require_columns(
    df: DataFrame, required_columns: Iterable[str], operation: str
) -> None:
    """Fail fast with a ValueError if `df` lacks a column that `operation` requires."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"{operation} needs the missing column(s) {', '.join(missing)}; "
            f"the input has {', '.join(df.columns)}"
        )


def get_numeric_features(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding keys, labels and forward-looking columns."""
    excluded = {"bar_time", "symbol", *FUTURE_COLUMNS, *LABEL_COLUMNS}
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]
