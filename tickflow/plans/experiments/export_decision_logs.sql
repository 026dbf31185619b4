-- uses: traded_decisions
SELECT decision_id, run_id, strftime(bar_time, '%Y-%m-%dT%H:%M:%S') AS iso_time, symbol, proba_up,
    signal, y_true, ret_fwd, trade_pnl
FROM traded_decisions
