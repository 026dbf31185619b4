-- uses: timed_ticks
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY symbol ORDER BY ts) + INTERVAL 60 SECOND AS begins
    FROM timed_ticks WHERE on_time
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_ticks,
    avg(price) AS mean_price
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY symbol ORDER BY ts) AS n FROM marked)
GROUP BY symbol, n
HAVING max(ts) + INTERVAL 180 SECOND <= (SELECT max(ts) FROM marked)
