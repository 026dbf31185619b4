-- uses: timed_ticks
WITH messages AS (
    SELECT msg_id, time_bucket(INTERVAL 5 MINUTE, arrived_at) AS period_start,
        msg_id > min(msg_id) OVER (PARTITION BY payload) AS is_resent
    FROM tick_messages
)
SELECT period_start, count(*) AS n_messages, count(*) - count(ts) AS n_invalid,
    count(ts) FILTER (is_resent) AS n_resent, count(*) FILTER (delay_s > 120) AS n_late,
    count(*) FILTER (delay_s < 0) AS n_early, count(DISTINCT symbol) AS n_symbols,
    max(delay_s) AS max_delay_s
FROM messages LEFT JOIN timed_ticks USING (msg_id)
GROUP BY period_start
