-- uses: traded_decisions
WITH latest AS (
    FROM traded_decisions
    QUALIFY decision_id = max(decision_id) OVER (PARTITION BY run_id, symbol, bar_time)
), members AS (
    SELECT *, round(avg(proba_up) OVER bar, 12) AS mean_proba
    FROM latest
    WINDOW bar AS (PARTITION BY horizon, symbol, bar_time)
    QUALIFY count(*) OVER bar > 1 AND min(y_true) OVER bar = max(y_true) OVER bar
), scores AS (
    SELECT horizon, run_id, count(*) AS n_bars,
        avg(((mean_proba > 0.5)::INT = y_true)::INT) AS accuracy,
        avg(pow(mean_proba - y_true, 2)) AS brier, avg(hit) AS member_accuracy,
        avg(pow(proba_up - y_true, 2)) AS member_brier, member_brier - brier AS brier_gain
    FROM members
    GROUP BY horizon, run_id
)
SELECT *,
    row_number() OVER (PARTITION BY horizon ORDER BY round(brier_gain, 12), run_id) = 1 AS is_best
FROM scores
