-- uses: bar_series
WITH framed AS (
    SELECT symbol, bar_time, list(ma1) OVER (clock RANGE 59999999 PRECEDING) AS short_frame,
        list(ma1) OVER (clock RANGE 209999999 PRECEDING) AS long_frame
    FROM bar_series
    WINDOW clock AS (PARTITION BY symbol ORDER BY epoch_us(bar_time))
)
SELECT symbol, bar_time, len(short_frame) AS n_short, list_avg(short_frame) AS mean_short,
    list_stddev_samp(short_frame) AS std_short, len(long_frame) AS n_long,
    list_avg(long_frame) AS mean_long, list_stddev_samp(long_frame) AS std_long
FROM framed
