-- uses: traded_decisions
WITH monthly AS (
    SELECT run_id, date_trunc('month', bar_time)::DATE AS month_start, threshold_pct,
        count(*) FILTER (proba_up >= threshold_pct / 100) AS trades,
        coalesce(sum(ret_fwd - fee_bps / 10000) FILTER (proba_up >= threshold_pct / 100), 0) AS pnl
    FROM (SELECT *, unnest(range(50, 91, 5))::INT AS threshold_pct FROM traded_decisions)
    GROUP BY ALL
), history AS (
    SELECT *, round(sum(pnl) OVER (PARTITION BY run_id, threshold_pct ORDER BY month_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 9) AS earned
    FROM monthly
)
SELECT * EXCLUDE (earned)
FROM history
WHERE earned IS NOT NULL OR threshold_pct = 60
QUALIFY row_number() OVER (
    PARTITION BY run_id, month_start ORDER BY earned DESC, threshold_pct DESC) = 1
