-- uses: usable_decisions
WITH totals AS (
    SELECT run_id, threshold_pct, count(*) FILTER (proba_up >= threshold_pct / 100) AS trades,
        coalesce(sum(ret_fwd) FILTER (proba_up >= threshold_pct / 100), 0) AS gross,
        avg(((proba_up >= threshold_pct / 100)::INT = y_true)::INT) AS accuracy
    FROM (SELECT *, unnest(range(50, 91))::INT AS threshold_pct FROM usable_decisions)
    GROUP BY run_id, threshold_pct
)
SELECT run_id, threshold_pct, fee_bps, trades, gross - trades * fee_bps / 10000 AS pnl, accuracy
FROM (SELECT *, unnest([0, 1, 2, 5, 10]) AS fee_bps FROM totals)
