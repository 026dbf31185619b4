-- uses: traded_decisions
SELECT decision_id, run_id, symbol, trade_pnl, cum_pnl,
    greatest(0, max(cum_pnl) OVER (PARTITION BY run_id, symbol ORDER BY bar_time, decision_id))
        - cum_pnl AS drawdown
FROM (
    SELECT *, sum(trade_pnl) OVER (PARTITION BY run_id, symbol ORDER BY bar_time, decision_id)
        AS cum_pnl
    FROM traded_decisions
)
