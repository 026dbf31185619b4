-- uses: bar_series
WITH grid AS (
    SELECT *, unnest([6, 6, 6, 11, 11, 11]) AS short_bars,
        unnest([21, 61, 181, 21, 61, 181]) AS long_bars
    FROM bar_series
), states AS (
    SELECT *, avg(ma1) OVER (bars ROWS long_bars - 1 PRECEDING) AS ma_long,
        avg(ma1) OVER (bars ROWS short_bars - 1 PRECEDING) - ma_long > 1e-12 * abs(ma_long) AS above
    FROM grid
    WINDOW bars AS (PARTITION BY symbol, short_bars, long_bars ORDER BY bar_time)
), exits AS (
    SELECT *, CASE WHEN above AND NOT lag(above) OVER bars AND ma1 > 0
        THEN lead(CASE WHEN NOT above THEN ma1 END IGNORE NULLS) OVER bars END AS exit_price
    FROM states
    WINDOW bars AS (PARTITION BY symbol, short_bars, long_bars ORDER BY bar_time)
)
SELECT symbol, short_bars, long_bars, count(exit_price) AS trades,
    count(*) FILTER (exit_price > ma1) AS wins,
    coalesce(sum(exit_price / ma1 - 1 - 0.0001), 0) AS pnl
FROM exits
GROUP BY symbol, short_bars, long_bars
