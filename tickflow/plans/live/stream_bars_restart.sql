-- uses: timed_ticks stream_bars
SELECT *, if(bar_time + INTERVAL 180 SECOND <= (
    SELECT max(ts) FROM timed_ticks WHERE on_time AND arrived_at < '2025-03-11'), 1, 2) AS run_no
FROM stream_bars
