-- uses: traded_decisions
SELECT run_id, symbol, count(*) AS n, count(*) FILTER (signal = 1) AS trades, sum(trade_pnl) AS pnl,
    avg(hit) AS acc_global, avg(hit) FILTER (age <= 500) AS acc_rolling
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, symbol ORDER BY bar_time DESC, decision_id DESC) AS age
    FROM traded_decisions
)
GROUP BY run_id, symbol
