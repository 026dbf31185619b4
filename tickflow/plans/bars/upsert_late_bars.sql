-- uses: ticks_in_bars
SELECT symbol, bar_time, count(*) AS n_ticks, avg(price) AS ma1,
    avg(price) FILTER (on_time) AS ma1_before,
    CASE WHEN bool_and(on_time) THEN 'kept' WHEN bool_or(on_time) THEN 'updated' ELSE 'inserted' END
        AS outcome
FROM ticks_in_bars
WHERE delay_s >= 0
GROUP BY symbol, bar_time
