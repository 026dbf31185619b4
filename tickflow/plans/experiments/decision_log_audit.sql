-- uses: usable_decisions
WITH usable AS (
    SELECT run_id, count(*) AS n, count(DISTINCT (symbol, bar_time)) AS n_bars,
        count(*) FILTER ((ret_fwd > 0)::INT <> y_true) AS n_wrong
    FROM usable_decisions GROUP BY run_id
)
SELECT run_id, n_logged, n_logged - coalesce(n, 0) AS n_unusable,
    coalesce(n - n_bars, 0) AS n_repeated, coalesce(n_wrong, 0) AS n_contradictory,
    run_id IN (SELECT run_id FROM experiment_runs) AS is_known
FROM (SELECT run_id, count(*) AS n_logged FROM decision_logs GROUP BY run_id)
LEFT JOIN usable USING (run_id)
