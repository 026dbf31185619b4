-- uses: bar_returns
WITH paired AS (
    SELECT symbol, ret, avg(ret) OVER same_time AS rest
    FROM bar_returns
    WINDOW same_time AS (PARTITION BY bar_time ORDER BY symbol
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY rest IS NOT NULL
)
SELECT symbol, count(*) AS n_returns,
    CASE WHEN var_pop(rest) > 1e-13 * var_pop(ret) THEN regr_slope(ret, rest) END AS beta,
    CASE WHEN beta IS NOT NULL AND min(ret) < max(ret) THEN corr(ret, rest) END AS correlation
FROM paired
GROUP BY symbol
HAVING n_returns >= 30
