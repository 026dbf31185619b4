"""Test the models shared by all symbols against the exact optimum or on holdout performance."""

from datetime import timedelta

import numpy as np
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
from tickflow.schemas import FEATURES

SAMPLE_AND_EDGE_CASES = pytest.mark.parametrize("tables", ["sample", "odd"])
SAMPLE_EDGE_AND_SPLIT_CASES = pytest.mark.parametrize(
    "tables", ["sample", "odd", "odd_in_pieces"]
)
KEY = ["symbol", "bar_time"]


@pytest.fixture
def training(folder):
    return to_pandas(from_sql("training_rows", folder), *KEY)


def join_and_check_scores(result, expected_rows):
    """Join the expected rows to their scores, asserting one probability per row and no extra rows."""
    assert_same_values(result.select([*KEY, "label"]), expected_rows)
    scores = expected_rows.merge(result.to_pandas())
    assert scores.proba_up.between(0, 1).all()
    return scores


def is_comparable_to_best_feature(scores):
    baseline_auc = brute_force.auc(scores.zscore_6, scores.label)
    return brute_force.auc(scores.proba_up, scores.label) > baseline_auc - 0.02


@SAMPLE_AND_EDGE_CASES
@parametrize_query("fit_logistic_model")
def test_logistic_model_matches_exact_optimum(training, result):
    model = brute_force.BatchModel(training)
    expected = {
        "term": [*FEATURES, "intercept"],
        "n": len(training),
        "mean_value": [*model.mean, None],
        "std_value": [*model.deviation, None],
        "weight": model.weights,
    }
    assert_same_values(
        result, pd.DataFrame(expected), {"weight": 1e-5, "mean_value": 1e-9}
    )


@SAMPLE_AND_EDGE_CASES
@parametrize_query("walk_forward_scores")
def test_walk_forward_folds_train_on_labels_from_prior_years(training, result):
    folds = []
    for year, test_rows in training.groupby(training.bar_time.dt.year):
        train_rows = training[training.label_time.dt.year < year]
        if train_rows.label.nunique() == 2:
            probabilities = brute_force.BatchModel(train_rows).predict(test_rows)
            folds.append(
                test_rows.assign(
                    fold_year=year, n_train=len(train_rows), proba_up=probabilities
                )
            )
    assert_same_values(result, pd.concat(folds), {"proba_up": 1e-4})


@SAMPLE_AND_EDGE_CASES
@parametrize_query("promote_model_versions")
def test_candidate_is_promoted_only_if_it_beats_champion(training, result):
    def log_loss(model, rows):
        return -np.log(np.maximum(model.chance_of_label(rows), 1e-15)).mean()

    quarter = training.bar_time.dt.to_period("Q")
    eval_rows = training[quarter == training.label_time.dt.to_period("Q")]
    versions = []
    champion = None
    champion_version = None
    for period, test_rows in eval_rows.groupby(quarter):
        train_rows = training[training.label_time < period.start_time]
        if train_rows.label.nunique() == 2:
            model, version = brute_force.BatchModel(train_rows), len(versions) + 1
            candidate_loss = log_loss(model, test_rows)
            champion_loss = champion and log_loss(champion, test_rows)
            promoted = champion is None or candidate_loss < champion_loss
            metrics = (
                len(train_rows),
                len(test_rows),
                candidate_loss,
                champion_version,
                champion_loss,
                promoted,
            )
            versions.append((period.start_time.date(), version, *metrics))
            if promoted:
                champion, champion_version = model, version
    tolerances = dict.fromkeys(["candidate_loss", "champion_loss"], 1e-5)
    assert_same_values(
        result, pd.DataFrame(versions, columns=result.column_names), tolerances
    )


@pytest.fixture
def live_rows(folder, tmp_path):
    """Return the feature rows for the closed bars built from the tick topic."""
    bars = brute_force.exact_closed_bars(folder)
    # Pad each symbol with three bars so the feature query has a full lookahead for every real bar.
    end = max(bar[0] for bar in bars)
    symbols = {bar[1] for bar in bars}
    padding = [
        (end + timedelta(days), symbol, 1.0, 0)
        for symbol in symbols
        for days in (1, 2, 3)
    ]
    live_features = from_sql(
        "build_features", write_tables(tmp_path, raw_bars=bars + padding)
    )
    return to_pandas(live_features, *KEY)


@SAMPLE_EDGE_AND_SPLIT_CASES
@parametrize_query("stream_trading_bot")
def test_bot_trains_with_six_row_delay_before_each_prediction(
    training, live_rows, result
):
    ret_fwd = (
        live_rows.groupby("symbol").ma1.shift(-6) / live_rows.ma1.replace(0, np.nan) - 1
    )
    rows = live_rows.assign(
        ret_fwd=ret_fwd, label=np.sign(ret_fwd).clip(0), proba_up=np.nan
    )
    for symbol, series in rows.groupby("symbol"):
        model = brute_force.OnlineModel(len(FEATURES))
        history = training[training.symbol == symbol]
        for example in zip(history[list(FEATURES)].to_numpy(float), history.label):
            model.learn(*example)
        x = series[list(FEATURES)].to_numpy(float)
        labels = series.label.to_numpy()
        probabilities = []
        for i in range(len(x)):
            if i >= 6 and not np.isnan(labels[i - 6]):
                model.learn(x[i - 6], labels[i - 6])
            probabilities.append(model.predict(x[i]))
        rows.loc[series.index, "proba_up"] = probabilities
    assert_same_values(result, brute_force.with_trades(rows), {"proba_up": 1e-6})


@SAMPLE_EDGE_AND_SPLIT_CASES
@parametrize_query("stream_live_signals")
def test_live_bars_are_scored_by_model_trained_on_history(training, live_rows, result):
    probabilities = brute_force.BatchModel(training).predict(live_rows)
    expected = live_rows.assign(
        proba_up=probabilities, signal=(probabilities >= 0.6).astype(int)
    )
    assert_same_values(result, expected, {"proba_up": 1e-4})


@SAMPLE_AND_EDGE_CASES
@parametrize_query("pooled_online_model")
def test_pooled_model_trains_on_labels_available_at_month_start(
    training, result, tables
):
    scores = join_and_check_scores(result, training)
    month_start = scores.bar_time.dt.to_period("M").dt.start_time
    assert (
        scores.n_learned == training.label_time.sort_values().searchsorted(month_start)
    ).all()
    assert (scores.proba_up[scores.n_learned == 0] == 0.5).all()
    assert tables == "odd" or is_comparable_to_best_feature(
        scores[scores.n_learned >= 5000]
    )


@SAMPLE_AND_EDGE_CASES
@parametrize_query("boosted_direction_model")
def test_boosted_trees_score_holdout_period(training, result, tables):
    scores = join_and_check_scores(result, training[training.bar_time >= "2024-01-01"])
    assert tables == "odd" or is_comparable_to_best_feature(scores)
    assert (scores.signal == (scores.proba_up >= 0.6)).all()


@SAMPLE_AND_EDGE_CASES
@parametrize_query("sequence_direction_model")
def test_recurrent_network_scores_holdout_rows_with_full_lookback(
    training, result, tables
):
    examples = training[training.groupby("symbol").cumcount() >= 20]
    scores = join_and_check_scores(result, examples[examples.bar_time >= "2024-01-01"])
    assert tables == "odd" or is_comparable_to_best_feature(scores)


@SAMPLE_AND_EDGE_CASES
@parametrize_query("feature_attribution")
def test_feature_contributions_sum_to_each_prediction(training, result):
    rows = result.to_pandas()
    predictions = rows.groupby(KEY)
    assert len(predictions) == (training.bar_time >= "2024-01-01").sum()
    log_odds = predictions.contribution.sum() + predictions.base_log_odds.first()
    np.testing.assert_allclose(
        brute_force.sigmoid(log_odds), predictions.proba_up.first()
    )

    by_rank = rows.assign(size=rows.contribution.abs()).groupby("feature_rank")
    assert sorted(by_rank.feature.first()) == sorted(FEATURES)
    np.testing.assert_allclose(
        by_rank["size"].mean(), by_rank.mean_abs_contribution.first()
    )
    assert by_rank.mean_abs_contribution.first().is_monotonic_decreasing


@SAMPLE_AND_EDGE_CASES
@parametrize_query("volatility_regimes")
def test_regimes_are_clusters_ordered_by_activity(folder, result):
    returns = to_pandas(from_sql("bar_returns", folder), *KEY)
    returns = returns.assign(block_start=returns.bar_time.dt.floor("10min"), n=1)
    by_block = returns.assign(gross=returns.ret.abs()).groupby(
        ["symbol", "block_start"]
    )
    blocks = (
        by_block[["n", "ret", "gross"]]
        .sum()
        .query("n >= 20 and gross > 0")
        .reset_index()
    )
    blocks = blocks.eval("activity = log(gross / n)\ntrend = abs(ret) / gross")
    assert_same_values(result.drop_columns("regime"), blocks)

    rows = result.to_pandas()
    points = rows[["activity", "trend"]].apply(lambda x: (x - x.mean()) / x.std(ddof=0))
    centroids = points.groupby(rows.regime).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.activity.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == rows.regime).mean() >= 0.99
