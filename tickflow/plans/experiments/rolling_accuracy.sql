-- uses: usable_decisions
SELECT decision_id, run_id, symbol, row_number() OVER in_order AS n,
    avg(hit) OVER in_order AS acc_global, avg(hit) OVER (in_order ROWS 499 PRECEDING) AS acc_rolling
FROM usable_decisions
WINDOW in_order AS (PARTITION BY run_id, symbol ORDER BY bar_time, decision_id)
