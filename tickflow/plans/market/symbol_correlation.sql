-- uses: bar_series
WITH returns AS MATERIALIZED (
    SELECT later.symbol, later.bar_time, ln(later.ma1 / earlier.ma1) AS ret
    FROM bar_series AS later JOIN bar_series AS earlier
        ON later.symbol = earlier.symbol AND later.bar_time = earlier.bar_time + INTERVAL 1 MINUTE
    WHERE later.bar_time = date_trunc('minute', later.bar_time)
        AND later.ma1 > 0 AND earlier.ma1 > 0
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_minutes,
    CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END
        AS correlation
FROM returns AS a JOIN returns AS b ON a.bar_time = b.bar_time AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING n_minutes >= 5
