-- uses: bar_series
SELECT symbol, bar_time,
    list_reduce(so_far, lambda ema, ma1: ema + 2 / 12 * (ma1 - ema)) AS ema_short,
    list_reduce(so_far, lambda ema, ma1: ema + 2 / 22 * (ma1 - ema)) AS ema_long,
    (ema_short - ema_long > 1e-9 * abs(ema_long))::INT AS ema_cross
FROM (
    SELECT symbol, bar_time, list(ma1) OVER (PARTITION BY symbol ORDER BY bar_time) AS so_far
    FROM bar_series
)
