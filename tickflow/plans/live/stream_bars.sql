-- uses: timed_ticks ticks_in_bars
SELECT bar_time, symbol, avg(price) AS ma1
FROM ticks_in_bars
WHERE on_time AND bar_time + INTERVAL 180 SECOND <= (SELECT max(ts) FROM timed_ticks WHERE on_time)
GROUP BY bar_time, symbol
