"""Settings shared by the batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

_TIME_COLUMN_ALIASES = ("bar_time", "time")


@dataclass(frozen=True)
class BarSettings:
    """Sliding window settings for bars: duration, slide and allowed lateness, in seconds."""

    width_s: int = 60
    slide_s: int = 10
    lateness_s: int = 120

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.width_s or self.width_s % self.slide_s:
            raise ValueError("width_s must be a positive multiple of slide_s")
        if self.lateness_s < 0:
            raise ValueError("lateness_s must not be negative")

    @property
    def closes_after_s(self) -> int:
        """Seconds from a bar's start until it is final: window duration plus allowed lateness."""
        return self.width_s + self.lateness_s


@dataclass(frozen=True)
class TradingSettings:
    """Prediction, learning and trading parameters for the trading trainer.

    With `label_delay` 0 the model trains on each row right after predicting it. Set it to
    `horizon` to defer training until the bar that determines the row's label has been reached.
    """

    horizon: int = 6
    threshold: float = 0.60
    fee_bps: float = 1.0
    learning_rate: float = 0.01
    label_delay: int = 0

    def __post_init__(self) -> None:
        if self.horizon < 1 or self.label_delay < 0:
            raise ValueError("horizon must be at least 1 and label_delay at least 0")
        if not 0 <= self.threshold <= 1:
            raise ValueError("threshold must lie between 0 and 1")


@dataclass(frozen=True)
class BarColumns:
    """Column names of stored bars. `bar_time` and `time` are treated as aliases."""

    time_column: str = "bar_time"
    symbol_column: str = "symbol"
    price_column: str = "ma1"

    def stored_names(self, columns: Collection[str]) -> dict[str, str]:
        """Map each canonical column name to its stored name in a table with these `columns`."""
        aliases = (
            _TIME_COLUMN_ALIASES if self.time_column in _TIME_COLUMN_ALIASES else ()
        )
        matches = (name for name in (self.time_column, *aliases) if name in columns)
        time_column = next(matches, self.time_column)
        return {
            "bar_time": time_column,
            "symbol": self.symbol_column,
            "ma1": self.price_column,
        }


@dataclass(frozen=True)
class MonitorSettings(BarColumns):
    """Input columns, label horizon and progress logging for the monitoring trainer.

    `keep_unlabelled_tail` assigns label 0 to the last `horizon` rows of a series instead of
    dropping them, for comparison with logs that were generated that way.
    """

    horizon: int = 3
    rolling_window: int = 500
    log_every: int = 1000
    keep_unlabelled_tail: bool = False

    def __post_init__(self) -> None:
        if min(self.horizon, self.rolling_window, self.log_every) < 1:
            raise ValueError("horizon, rolling_window and log_every must be at least 1")


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location, trigger and rate limits for a streaming job.

    A live job triggers every `trigger_s` seconds. Otherwise the job processes the available data
    and stops, and the next run resumes from the checkpoint. Each trigger reads at most
    `intake_bytes` from files or `intake_records` from Kafka, leaving the rest for the next trigger.
    The default limits scale with the number of cores.
    """

    progress: str
    live: bool = False
    trigger_s: int = 10
    intake_bytes: int | None = None
    intake_records: int | None = None

    @property
    def set_aside(self) -> str:
        """Path of the table of late rows, which arrived after their results were emitted."""
        return f"{self.progress}/set_aside"
