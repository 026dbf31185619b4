"""Test that approximate and nondeterministic queries stay within their stated bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import assert_same_values, from_sql, parametrize_query, to_pandas
from tickflow.schemas import FEATURES
from tickflow.sources.tables import table_path

pytestmark = pytest.mark.parametrize("tables", ["sample", "odd"])


def assert_is_quantile(estimate, values, quantile, atol):
    """Assert that the estimate is within `atol` of a value whose rank is near the target rank."""
    min_rank = (values < estimate - atol).sum() + 1
    max_rank = (values <= estimate + atol).sum()
    rank_tol = 0.001 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - rank_tol <= quantile * len(values) <= max_rank + rank_tol
    )


@parametrize_query("approx_delay_quantiles")
def test_delay_quantiles(folder, result):
    delays = from_sql("timed_ticks", folder).to_pandas().groupby("symbol").delay_s
    assert_same_values(
        result.select(["symbol", "n"]), delays.size().rename("n").reset_index()
    )
    for row in result.to_pylist():
        for percentile in (50, 95, 99):
            symbol_delays = delays.get_group(row["symbol"])
            assert_is_quantile(
                row[f"p{percentile}_s"], symbol_delays, percentile / 100, 1e-9
            )


@parametrize_query("approx_feature_quantiles")
def test_feature_quantiles(folder, result):
    features = from_sql("build_features", folder).to_pandas()
    assert len(result) == 7 * len(FEATURES)
    for row in result.to_pandas().itertuples():
        atol = 1e-6 if row.feature == "zscore_6" else 1e-9 * abs(row.estimate)
        assert row.n == len(features)
        assert_is_quantile(row.estimate, features[row.feature], row.pct / 100, atol)


@parametrize_query("approx_distinct_ticks")
def test_distinct_counts(folder, result):
    ticks = from_sql("parse_ticks", folder).to_pandas()
    period_starts = {
        "all": pd.Timestamp(0),
        "day": ticks.arrived_at.dt.floor("D"),
        "hour": ticks.arrived_at.dt.floor("h"),
    }
    ticks["tick"] = ticks.groupby(["epoch_s", "symbol", "price"]).ngroup()
    ticks_by_grain = pd.concat(
        ticks.assign(grain=g, period_start=start) for g, start in period_starts.items()
    )
    periods = ticks_by_grain.groupby(["grain", "period_start"])
    exact_counts = periods.size().rename("n_ticks").reset_index()
    assert_same_values(result.select(exact_counts.columns), exact_counts)
    estimates = to_pandas(result, "grain", "period_start")
    np.testing.assert_allclose(
        estimates.distinct_ticks, periods.tick.nunique(), rtol=0.03
    )
    np.testing.assert_allclose(
        estimates.distinct_symbols, periods.symbol.nunique(), rtol=0.03
    )


@parametrize_query("compact_bar_files")
def test_compaction_preserves_rows_and_writes_one_file_per_day(folder, result):
    raw_bars = pd.read_parquet(table_path(folder, "raw_bars"))
    bars_by_date = raw_bars.groupby(
        raw_bars.bar_time.dt.date.rename("bar_date"), dropna=False
    )
    expected = bars_by_date.agg(
        n_rows=("file_id", "size"),
        n_symbols=("symbol", "nunique"),
        n_files_before=("file_id", "nunique"),
    )
    assert_same_values(result, expected.reset_index().assign(n_files_after=1))


@parametrize_query("run_result_intervals")
def test_intervals_match_larger_reference_bootstrap(folder, result):
    decisions = from_sql("traded_decisions", folder).to_pandas()
    daily_pnl_by_run = decisions.groupby(
        ["run_id", decisions.bar_time.dt.date]
    ).trade_pnl.sum()
    assert len(result) == decisions.run_id.nunique()
    for run in result.to_pandas().itertuples():
        daily_pnl = daily_pnl_by_run[run.run_id].to_numpy()
        bootstrap_means = (
            np.random.default_rng(1).dirichlet(np.ones(len(daily_pnl)), 20_000)
            @ daily_pnl
        )
        assert (run.n_days, run.mean_daily) == (
            len(daily_pnl),
            pytest.approx(daily_pnl.mean()),
        )
        assert (
            np.quantile(bootstrap_means, 0.01) - 1e-12
            <= run.low
            <= np.quantile(bootstrap_means, 0.1) + 1e-12
        )
        assert (
            np.quantile(bootstrap_means, 0.9) - 1e-12
            <= run.high
            <= np.quantile(bootstrap_means, 0.99) + 1e-12
        )
        assert run.chance_of_gain == pytest.approx(
            (bootstrap_means > 0).mean(), abs=0.08
        )
