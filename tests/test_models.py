"""Tests for model behaviour that the named queries do not expose."""

import math
from datetime import timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import (
    START,
    assert_same_rows,
    assert_same_values,
    make_df,
    from_sql,
    to_pandas,
    collect_tuples,
)
from tickflow.models import boosted, sequence
from tickflow.models.attribution import Condition, Leaf
from tickflow.models.online import OnlineTraining
from tickflow.models.recurrent import Network
from tickflow.models.stretches import STRETCH_ROWS_SETTING, Stretches
from tickflow.models.trainers import compute_training_progress
from tickflow.plans.features import training_rows
from tickflow.schemas import FEATURES, TRAINING_ROWS_SCHEMA
from tickflow.settings import MonitorSettings
from tickflow.sources.workspace import materialize


def make_noisy_df(spark, num_rows):
    """Build a single-symbol DataFrame with 48 rows per day and a noisy label derived from `x`."""
    rng = np.random.default_rng(4)
    rows = [
        (START + timedelta(minutes=30 * n), "HOT", x, 7.0, int(x + noise > 0))
        for n, (x, noise) in enumerate(rng.standard_t(3, (num_rows, 2)).tolist())
    ]
    return make_df(
        spark,
        rows,
        "bar_time timestamp, symbol string, x double, flat double, label int",
    )


def test_forty_segments_converge_to_sequential_result_in_few_passes(
    session_with, monkeypatch
):
    passes = []
    original_improve = OnlineTraining._improve
    monkeypatch.setattr(
        OnlineTraining,
        "_improve",
        lambda *args: passes.append(1) or original_improve(*args),
    )
    df = make_noisy_df(session_with({STRETCH_ROWS_SETTING: 96}), 40 * 96)
    segments = Stretches.of(df)
    predictions = OnlineTraining(segments, ["x", "flat"]).predictions()

    expected = brute_force.with_online_predictions(
        to_pandas(df, "bar_time"), ["x", "flat"]
    )
    assert_same_values(predictions, expected.assign(n_learned=expected.index))
    assert (
        max(size for *_, size in collect_tuples(segments.summaries(n=F.count("*"))))
        <= 96 + 48
    )
    assert len(passes) <= 8


def test_training_on_real_features_converges_in_few_passes(
    session_with, data_dirs, monkeypatch
):
    passes = []
    original_improve = OnlineTraining._improve
    monkeypatch.setattr(
        OnlineTraining,
        "_improve",
        lambda *args: passes.append(1) or original_improve(*args),
    )
    sample_rows = to_pandas(
        from_sql("training_rows", data_dirs["sample"]), "symbol", "bar_time"
    )
    # Combine all symbols into one series: the price jumps between them make convergence harder.
    hot_key_rows = sample_rows.assign(
        symbol="HOT", bar_time=START + sample_rows.index * timedelta(minutes=30)
    )
    spark = session_with({STRETCH_ROWS_SETTING: len(hot_key_rows) // 25})
    segments = Stretches.of(
        materialize(spark.createDataFrame(hot_key_rows, TRAINING_ROWS_SCHEMA))
    )
    predictions = OnlineTraining(segments, FEATURES).predictions().drop("n_learned")
    assert_same_values(
        predictions,
        brute_force.with_online_predictions(hot_key_rows),
        {"proba_up": 1e-8},
    )
    assert len(passes) <= 8


def test_progress_log_interval_and_rolling_window_are_configurable(spark):
    df = make_noisy_df(spark, 700)
    progress = compute_training_progress(
        df, MonitorSettings(rolling_window=9, log_every=50)
    )
    predictions = brute_force.with_online_predictions(
        to_pandas(df, "bar_time"), ["x", "flat"]
    )
    assert_same_values(
        progress, brute_force.compute_accuracy_progress(predictions, window=9, step=50)
    )


def test_boosted_trees_are_independent_of_holdout_labels_and_partitioning(
    spark, data_dirs
):
    df = materialize(training_rows(spark, data_dirs["odd"]))
    settings = boosted.BoostingSettings(trees=2)
    flipped_df = df.withColumn(
        "label", F.expr("if(year(label_time) < 2024, label, 1 - label)")
    )
    model = boosted.fit(df, settings)
    flipped_model = boosted.fit(flipped_df.repartition(3), settings)
    assert_same_rows(boosted.predict(model, df), boosted.predict(flipped_model, df))
    assert boosted.fit(df.where("label = 1"), settings) is None


def test_shapley_table_averages_over_all_feature_permutations():
    leaf = Leaf(
        2.0, {0: Condition(share=0.2), 4: Condition(share=0.7), 5: Condition(share=0.5)}
    )
    conditions_met = {0: True, 4: False, 5: True}
    expected = dict.fromkeys(conditions_met, 0.0)
    for order in permutations(conditions_met):
        coalition = {}
        for feature in order:
            previous_value = leaf.expected(coalition)
            coalition[feature] = conditions_met[feature]
            expected[feature] += (
                leaf.expected(coalition) - previous_value
            ) / math.factorial(len(conditions_met))
    assert leaf.shapley_table()[0b101].tolist() == pytest.approx(
        list(expected.values())
    )


def test_network_gradient_matches_finite_differences():
    network = Network(inputs=3, cells=2)
    rng = np.random.default_rng(0)
    parameters = network.initial(seed=1)
    sequences = rng.normal(size=(5, 4, 3))
    labels = np.array([0, 1, 1, 0])

    def loss(weights):
        return -np.log(np.abs(1 - labels - network.predict(weights, sequences))).mean()

    perturbations = 1e-6 * np.eye(len(parameters))
    expected = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(
        network.gradient(parameters, sequences, labels), expected, atol=1e-8
    )


def test_network_is_independent_of_holdout_rows_and_arrow_batch_size(
    session_with, data_dirs
):
    def fit_parameters(batch_size, transform):
        spark = session_with(
            {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        )
        df = spark.createDataFrame(
            from_sql("training_rows", data_dirs["odd"]), TRAINING_ROWS_SCHEMA
        )
        settings = sequence.SequenceSettings(epochs=2, examples_per_copy=20)
        return sequence.fit(
            sequence.scale_training_rows(transform(df)), settings
        ).astype(np.float32)

    train_filter = "year(label_time) < 2024"
    baseline = fit_parameters(7, lambda df: df)
    without_holdout = fit_parameters(10_000, lambda df: df.where(train_filter))
    masked_zscore = F.expr(f"if({train_filter}, zscore_6, 0)")
    with_masked_holdout = fit_parameters(
        33, lambda df: df.withColumn("zscore_6", masked_zscore)
    )
    assert (baseline == without_holdout).all() and (
        baseline == with_masked_holdout
    ).all()


def test_network_save_and_load_preserves_parameters_and_settings(spark, tmp_path):
    settings = sequence.SequenceSettings(cells=3)
    parameters = settings.network.initial(seed=2)
    sequence.save(spark, parameters, settings, f"{tmp_path}/network")
    loaded_parameters, loaded_settings = sequence.load(spark, f"{tmp_path}/network")
    assert loaded_settings == settings and (loaded_parameters == parameters).all()
