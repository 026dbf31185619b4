-- uses: bar_series
WITH ahead AS (
    SELECT *, lead(ma1, horizon) OVER bars AS ma1_fwd, lead(bar_time, horizon) OVER bars AS later
    FROM (SELECT *, unnest([3, 6]) AS horizon FROM bar_series)
    WINDOW bars AS (PARTITION BY symbol, horizon ORDER BY bar_time)
)
SELECT symbol, bar_time, horizon, ma1_fwd, ma1_fwd / ma1 - 1 AS ret_fwd,
    (ret_fwd > 0)::INT AS label, later + INTERVAL 180 SECOND AS known_at
FROM ahead
WHERE ma1 <> 0 AND ma1_fwd IS NOT NULL
