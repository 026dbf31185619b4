-- uses: usable_decisions
SELECT *, (proba_up >= threshold)::INT AS signal,
    if(signal = 1, ret_fwd - fee_bps / 10000, 0) AS trade_pnl
FROM usable_decisions JOIN experiment_runs USING (run_id)
