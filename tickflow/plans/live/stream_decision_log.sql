-- uses: train_decision_log
SELECT bar_time, symbol, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) - 1 AS n_learned,
    proba_up, signal, y_true, trade_pnl
FROM train_decision_log
