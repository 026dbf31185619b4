-- uses: timed_ticks
SELECT symbol, count(*) AS n_ticks, lateness_s, count(*) FILTER (delay_s > lateness_s) AS n_lost,
    n_lost / n_ticks AS lost_share
FROM (SELECT *, unnest([10, 30, 60, 120, 300, 900, 3600]) AS lateness_s FROM timed_ticks)
WHERE delay_s >= 0
GROUP BY symbol, lateness_s
