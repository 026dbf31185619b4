"""Data-parallel training of a recurrent network on each symbol's recent feature rows.

Each epoch trains one model replica per group of examples and averages the replicas' parameters
(McMahan et al., 2017). The group size is independent of the dataset size, so replicas never
diverge too far to be averaged. Training rows are partitioned separately, so neither held-out rows
nor session settings affect group boundaries. The overlapping input sequences are built only
inside the tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.models.holdout import (
    repartition_deterministically,
    is_held_out,
    is_known_before,
)
from tickflow.models.recurrent import Network
from tickflow.models.scaling import scale_free_features
from tickflow.models.sums import sum_arrays
from tickflow.operators.series import IS_OVERLAP, Series
from tickflow.schemas import FEATURES
from tickflow.sources.tables import (
    create_empty_df,
    read_parquet,
    create_small_df,
    write_table,
)
from tickflow.sources.workspace import materialize

_SCORE_SCHEMA = "symbol string, bar_time timestamp, label int, proba_up double"
_SAVED_MODEL_SCHEMA = (
    "settings string, features array<string>, parameters array<double>"
)


@dataclass(frozen=True)
class SequenceSettings:
    """Network size, training hyperparameters and the start date of the holdout period."""

    held_out_from: str = "2024-01-01"
    earlier_rows: int = 20
    cells: int = 8
    epochs: int = 4
    examples_per_copy: int = 8192
    batch_size: int = 128
    learning_rate: float = 0.02
    seed: int = 7

    @property
    def network(self) -> Network:
        """The network configured by these settings."""
        return Network(len(FEATURES), self.cells)


def scale_training_rows(training_df: DataFrame) -> DataFrame:
    """Scale the features and materialize the rows as input for `fit` and `predict`."""
    scaled = [
        value.cast("float").alias(name) for name, value in scale_free_features().items()
    ]
    return materialize(
        training_df.select("symbol", "bar_time", "label", "label_time", *scaled)
    )


def _arrange_sequence_rows(
    df: DataFrame, settings: SequenceSettings, condition: Column
) -> DataFrame:
    """Partition and sort rows so that each example directly follows its lookback rows.

    `chosen` flags the examples: rows that match `condition` and have a full lookback window.
    """
    series = Series.by_day(df).with_neighbours(before=settings.earlier_rows)
    sorted_df = repartition_deterministically(
        series.rows, df.count(), series.slice_keys, "bar_time"
    )
    has_history = F.row_number().over(series.window) > settings.earlier_rows
    is_example = (has_history & ~F.col(IS_OVERLAP) & condition).alias("chosen")
    return materialize(
        sorted_df.select("symbol", "bar_time", "label", is_example, *FEATURES)
    )


def fit(df: DataFrame, settings: SequenceSettings) -> np.ndarray | None:
    """Fit parameters on data before the holdout period; return None unless it has both classes."""
    train_df = df.where(is_known_before(settings.held_out_from))
    train_df = _arrange_sequence_rows(train_df, settings, F.lit(True)).drop(
        "symbol", "bar_time"
    )
    if not train_df.where("chosen").agg(F.min("label") < F.max("label")).first()[0]:
        return None
    parameters = settings.network.initial(settings.seed)
    for epoch in range(settings.epochs):
        parameters = _train_epoch(
            train_df, parameters.astype(np.float32), settings, epoch
        )
    return parameters


def predict(
    df: DataFrame, parameters: np.ndarray | None, settings: SequenceSettings
) -> DataFrame:
    """Predict `proba_up` for each held-out example; return no rows if `parameters` is None."""
    if parameters is None:
        return create_empty_df(df.sparkSession, _SCORE_SCHEMA)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for examples, sequences in _iter_example_batches(batches, settings):
            proba_up = settings.network.predict(
                parameters.astype(np.float32), sequences
            )
            keys = examples.select(["symbol", "bar_time", "label"])
            yield keys.append_column("proba_up", pa.array(proba_up, pa.float64()))

    return _arrange_sequence_rows(
        df, settings, is_held_out(settings.held_out_from)
    ).mapInArrow(score_partition, _SCORE_SCHEMA)


def save(
    spark: SparkSession, parameters: np.ndarray, settings: SequenceSettings, path: str
) -> None:
    """Save the network parameters with their settings and feature names."""
    model = json.dumps(asdict(settings)), list(FEATURES), parameters.tolist()
    write_table(create_small_df(spark, [model], _SAVED_MODEL_SCHEMA), path)


def load(spark: SparkSession, path: str) -> tuple[np.ndarray, SequenceSettings]:
    """Load the parameters and settings written by `save`."""
    model = read_parquet(spark, path, _SAVED_MODEL_SCHEMA).first()
    if model.features != list(FEATURES):
        raise ValueError(
            f"the network was trained on other features: {', '.join(model.features)}"
        )
    return np.array(model.parameters), SequenceSettings(**json.loads(model.settings))


def _iter_example_batches(
    batches: Iterator[pa.RecordBatch], settings: SequenceSettings
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the `chosen` rows and their input sequences in groups of up to `examples_per_copy`.

    The groups do not depend on Arrow batch boundaries.
    """
    lookback = settings.earlier_rows
    group_size = settings.examples_per_copy
    values = np.zeros((lookback, len(FEATURES)), np.float32)
    pending = []
    sequences = np.zeros((lookback + 1, 0, len(FEATURES)), np.float32)
    for batch in batches:
        batch_values = np.column_stack([batch[name].to_numpy() for name in FEATURES])
        values = np.vstack([values[len(values) - lookback :], batch_values])
        example_indices = np.flatnonzero(batch["chosen"].to_numpy(zero_copy_only=False))
        examples = pa.concat_batches([*pending, batch.take(example_indices)])
        window_indices = np.add.outer(np.arange(lookback + 1), example_indices)
        sequences = np.concatenate([sequences, values[window_indices]], axis=1)
        while len(examples) >= group_size:
            yield examples[:group_size], sequences[:, :group_size]
            examples = examples[group_size:]
            sequences = sequences[:, group_size:]
        pending = [examples]
    if sequences.size:
        yield pending[0], sequences


def _train_epoch(
    df: DataFrame, parameters: np.ndarray, settings: SequenceSettings, epoch: int
) -> np.ndarray:
    def train_replicas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for examples, sequences in _iter_example_batches(batches, settings):
            labels = examples["label"].to_numpy().astype(np.float32)
            replica_parameters = _apply_adam_steps(
                parameters, sequences, labels, settings, epoch
            )
            yield epoch, len(labels) * np.append(replica_parameters, 1.0)

    weighted_sum = sum_arrays(df, train_replicas)[epoch]
    return weighted_sum[:-1] / weighted_sum[-1]


def _apply_adam_steps(
    parameters: np.ndarray,
    sequences: np.ndarray,
    labels: np.ndarray,
    settings: SequenceSettings,
    epoch: int,
) -> np.ndarray:
    """Return the parameters after one pass of mini-batch Adam (Kingma and Ba, 2015)."""
    shuffled = np.random.default_rng([settings.seed, epoch]).permutation(len(labels))
    minibatches = np.array_split(shuffled, max(1, len(shuffled) // settings.batch_size))
    learning_rate = settings.learning_rate / (1 + epoch) ** 0.5
    first_moment = second_moment = 0.0
    for step, indices in enumerate(minibatches, start=1):
        gradient = settings.network.gradient(
            parameters, sequences[:, indices], labels[indices]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient * gradient
        denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        parameters = (
            parameters - learning_rate * first_moment / (1 - 0.9**step) / denominator
        )
    return parameters
