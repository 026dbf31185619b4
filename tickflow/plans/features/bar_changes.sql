-- uses: bar_series
SELECT symbol, bar_time, ma1, ma1 - lag(ma1) OVER bars AS delta1,
    ma1 - lag(ma1, 3) OVER bars AS delta3,
    CASE WHEN lag(ma1) OVER bars > 0 THEN ma1 / lag(ma1) OVER bars - 1 END AS ma1_pct,
    epoch(bar_time - lag(bar_time) OVER bars) AS gap_s
FROM bar_series
WINDOW bars AS (PARTITION BY symbol ORDER BY bar_time)
