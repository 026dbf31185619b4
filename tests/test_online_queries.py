"""Test that the online trainers match sequential row-by-row training, even on split series."""

import pandas as pd
import pytest

from tests import brute_force
from tests.helpers import (
    assert_same_values,
    from_sql,
    parametrize_query,
    to_pandas,
    write_tables,
)
from tickflow.schemas import FEATURES, FUTURE_COLUMNS

pytestmark = pytest.mark.parametrize("tables", ["sample", "odd", "odd_in_pieces"])

FEATURES_WITH_DELTAS = [*FEATURES, "delta1", "delta3"]


def load_sorted_reference(query_name, folder):
    return to_pandas(from_sql(query_name, folder), "bar_time")


def monitored_rows(folder):
    rows = brute_force.with_deltas(
        load_sorted_reference("build_features", folder), "ma1"
    )
    rows = rows.assign(later=rows.groupby("symbol").ma1.shift(-3)).dropna()
    return rows.assign(label=(rows.later > rows.ma1).astype(int))


@parametrize_query("delayed_label_training")
def test_delayed_training_uses_six_row_label_delay(folder, result):
    expected = brute_force.with_online_predictions(
        load_sorted_reference("training_rows", folder), delay=6
    )
    assert_same_values(result, brute_force.with_trades(expected), {"proba_up": 1e-6})


@parametrize_query("train_progress_log")
def test_progress_log(folder, result):
    predictions = brute_force.with_online_predictions(
        monitored_rows(folder), FEATURES_WITH_DELTAS
    )
    assert_same_values(result, brute_force.compute_accuracy_progress(predictions))


@parametrize_query("market_index_training")
def test_market_index_trains_as_single_series_with_own_label(folder, result):
    market_index = load_sorted_reference("market_index_labels", folder).assign(
        symbol="all"
    )
    rows = brute_force.with_deltas(market_index, "index_level").dropna()
    features = ["n_symbols", "index_level", "delta1", "delta3"]
    predictions = brute_force.with_online_predictions(rows, features)
    assert_same_values(result, brute_force.compute_accuracy_progress(predictions))


@parametrize_query("label_leak_audit")
def test_label_leakage_inflates_accuracy(folder, result):
    rows = monitored_rows(folder)

    def compute_accuracy(features):
        predicted_up = (
            brute_force.with_online_predictions(rows, features).proba_up > 0.5
        )
        return (predicted_up == rows.label).groupby(rows.symbol).mean()

    positive_rate = rows.groupby("symbol").label.mean()
    expected = pd.DataFrame(
        {
            "n": rows.groupby("symbol").size(),
            "acc_clean": compute_accuracy(FEATURES_WITH_DELTAS),
            "acc_leaky": compute_accuracy([*FEATURES_WITH_DELTAS, *FUTURE_COLUMNS]),
            "majority_share": 0.5 + (positive_rate - 0.5).abs(),
        }
    )
    assert_same_values(result, expected.reset_index())
    assert expected.acc_leaky.mean() > expected.acc_clean.mean()


@parametrize_query("horizon_sweep")
def test_sweep_trains_each_parameter_combination_from_scratch(folder, result):
    features = load_sorted_reference("build_features", folder)
    summaries = []
    for horizon in (3, 6, 12):
        future_price = features.groupby("symbol").ma1.shift(-horizon)
        rows = (
            features.assign(ret_fwd=future_price / features.ma1 - 1)
            .query("ma1 != 0")
            .dropna()
        )
        rows = rows.assign(label=(rows.ret_fwd > 0).astype(int))
        for rate_permille in (1, 10, 30):
            predictions = brute_force.with_online_predictions(
                rows, rate=rate_permille / 1000
            )
            summary = brute_force.summarize_results(
                brute_force.with_trades(predictions)
            )
            summaries.append(
                summary.assign(horizon=horizon, rate_permille=rate_permille)
            )
    assert_same_values(result, pd.concat(summaries))


@parametrize_query("online_model_state")
def test_resuming_from_saved_state_matches_single_pass(folder, result):
    terms = []
    for symbol, rows in load_sorted_reference("training_rows", folder).groupby(
        "symbol"
    ):
        model = brute_force.OnlineModel(len(FEATURES))
        for x, label in zip(rows[list(FEATURES)].to_numpy(float), rows.label):
            model.learn(x, label)
        state = zip(FEATURES, model.weights, model.mean, model.deviation)
        terms += [(symbol, model.n, *term) for term in state]
        terms.append((symbol, model.n, "intercept", model.intercept, None, None))
    columns = ["symbol", "n", "term", "weight", "mean_value", "std_value"]
    tolerances = {"weight": 1e-6, "mean_value": 1e-9, "std_value": 1e-9}
    assert_same_values(result, pd.DataFrame(terms, columns=columns), tolerances)


@parametrize_query("ticks_to_run_summary")
def test_end_to_end_pipeline(folder, result, tmp_path):
    bars_dir = write_tables(tmp_path, raw_bars=brute_force.exact_closed_bars(folder))
    predictions = brute_force.with_online_predictions(
        load_sorted_reference("training_rows", bars_dir)
    )
    assert_same_values(
        result, brute_force.summarize_results(brute_force.with_trades(predictions))
    )
