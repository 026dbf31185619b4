-- uses: traded_decisions
SELECT *, (row_number() OVER (ORDER BY round(pnl, 9) DESC, run_id))::INT AS place
FROM (
    SELECT run_id, count(decision_id) AS n, avg((signal = y_true)::INT) AS accuracy,
        count(*) FILTER (signal = 1) AS trades, coalesce(sum(trade_pnl), 0) AS pnl
    FROM experiment_runs LEFT JOIN traded_decisions USING (run_id)
    GROUP BY run_id
)
