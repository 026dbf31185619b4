-- uses: bar_series
WITH adjacent AS MATERIALIZED (
    SELECT symbol, bar_time, ma1, lag(ma1) OVER bars AS previous
    FROM bar_series
    WINDOW bars AS (PARTITION BY symbol ORDER BY bar_time)
    QUALIFY bar_time = lag(bar_time) OVER bars + INTERVAL 10 SECOND AND ma1 > 0 AND previous > 0
)
SELECT symbol, bar_time, ln(ma1 / previous) AS ret FROM adjacent
