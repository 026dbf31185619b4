-- uses: timed_ticks
SELECT *, time_bucket(INTERVAL 10 SECOND, ts) - to_seconds(unnest(range(0, 60, 10))) AS bar_time
FROM timed_ticks
