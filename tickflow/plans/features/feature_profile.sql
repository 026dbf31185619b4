-- uses: training_rows
WITH long AS (
    UNPIVOT training_rows ON COLUMNS(* EXCLUDE (bar_time, symbol, ret_fwd, label, label_time))
    INTO NAME feature VALUE x
)
SELECT symbol, feature, count(*) AS n, avg(label) AS up_share, avg(x) AS mean_value,
    if(stddev_pop(x) > 1e-9 * abs(avg(x)), stddev_pop(x), 0) AS std_value, min(x) AS min_value,
    max(x) AS max_value,
    CASE WHEN std_value > 0 AND min(label) < max(label) THEN corr(x, label) END AS label_corr
FROM long
GROUP BY symbol, feature
