-- uses: usable_decisions
SELECT run_id, least(floor(10 * proba_up), 9)::INT AS band, count(*) AS n,
    avg(proba_up) AS mean_proba, avg(y_true) AS up_share, avg(ret_fwd) AS mean_return
FROM usable_decisions
GROUP BY ALL
