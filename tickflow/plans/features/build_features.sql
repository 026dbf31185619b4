-- uses: bar_changes
WITH framed AS (
    SELECT bar_time, symbol, ma1, lag(ma1) OVER bars AS ma1_prev, delta1 AS ma1_diff, ma1_pct,
        avg(ma1) OVER (bars ROWS 5 PRECEDING) AS ma1_mean_6,
        list_stddev_samp(list(ma1) OVER (bars ROWS 5 PRECEDING)) AS ma1_std_6,
        avg(ma1) OVER (bars ROWS 20 PRECEDING) AS ma1_mean_20,
        list_stddev_samp(list(ma1) OVER (bars ROWS 20 PRECEDING)) AS ma1_std_20,
        CASE WHEN ma1_std_6 > 0 THEN (ma1 - ma1_mean_6) / ma1_std_6 END AS zscore_6,
        avg(abs(ma1_pct)) OVER (bars ROWS 20 PRECEDING) AS vol_20,
        avg(ma1) OVER (bars ROWS 10 PRECEDING) AS ma_short_10,
        ma1_mean_20 AS ma_long_20,
        (ma_short_10 - ma_long_20 > 1e-12 * abs(ma_long_20))::INT AS ma_cross,
        lead(ma1, 3) OVER bars AS ma1_fwd3,
        (ma1_fwd3 > ma1)::INT AS label_up3
    FROM bar_changes
    WINDOW bars AS (PARTITION BY symbol ORDER BY bar_time)
)
SELECT * FROM framed WHERE COLUMNS(*) IS NOT NULL
