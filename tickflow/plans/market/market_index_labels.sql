-- uses: bar_returns
WITH points AS (
    SELECT bar_time, count(*) AS n_symbols,
        100 * exp(sum(avg(ret)) OVER (ORDER BY bar_time)) AS index_level
    FROM bar_returns GROUP BY bar_time
)
SELECT *, lead(index_level, 6) OVER (ORDER BY bar_time) / index_level - 1 AS ret_fwd,
    (ret_fwd > 1e-10)::INT AS label
FROM points
QUALIFY ret_fwd IS NOT NULL
