-- uses: stream_bars
WITH means AS (
    SELECT symbol, bar_time, avg(ma1) OVER (bars ROWS 10 PRECEDING) AS ma_short,
        avg(ma1) OVER (bars ROWS 20 PRECEDING) AS ma_long,
        if(ma_short - ma_long > 1e-12 * abs(ma_long), 'up', 'down') AS direction
    FROM stream_bars
    WINDOW bars AS (PARTITION BY symbol ORDER BY bar_time)
)
SELECT symbol, bar_time, direction, ma_short, ma_long
FROM means
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY bar_time)
