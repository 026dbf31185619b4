-- uses: ticks_in_bars
SELECT symbol, bar_time, count(*) AS n_ticks, avg(price) AS ma1, max(arrived_at) AS updated_at
FROM ticks_in_bars
WHERE delay_s >= 0
GROUP BY symbol, bar_time
