-- uses: traded_decisions
WITH latest AS (
    FROM traded_decisions
    QUALIFY decision_id = max(decision_id) OVER (PARTITION BY run_id, symbol, bar_time)
)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_common,
    avg((a.signal = b.signal)::INT) AS agreement,
    sum(a.trade_pnl) AS pnl_a, sum(b.trade_pnl) AS pnl_b
FROM latest AS a JOIN latest AS b USING (symbol, bar_time)
WHERE a.run_id < b.run_id
GROUP BY ALL
