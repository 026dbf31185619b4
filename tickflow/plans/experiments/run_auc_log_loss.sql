-- uses: usable_decisions
WITH ranked AS (
    SELECT *, (rank() OVER by_proba + count(*) OVER by_proba) / 2 AS mid_rank
    FROM usable_decisions
    WINDOW by_proba AS (PARTITION BY run_id ORDER BY proba_up)
)
SELECT run_id,
    (avg(mid_rank) FILTER (y_true = 1) - (sum(y_true) + 1) / 2) / nullif(sum(1 - y_true), 0) AS auc,
    avg(-ln(greatest(if(y_true = 1, proba_up, 1 - proba_up), 1e-15))) AS log_loss,
    avg(pow(proba_up - y_true, 2)) AS brier,
    count(*) FILTER (hit = 1 AND y_true = 1) AS tp, count(*) FILTER (hit = 0 AND y_true = 0) AS fp,
    count(*) FILTER (hit = 1 AND y_true = 0) AS tn, count(*) FILTER (hit = 0 AND y_true = 1) AS fn
FROM ranked
GROUP BY run_id
