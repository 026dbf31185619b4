WITH polls AS (
    SELECT *, count(*) FILTER (http_status = 200) OVER in_order AS successes,
        lead(polled_at) OVER in_order AS next_at
    FROM ticker_responses
    WINDOW in_order AS (PARTITION BY symbol ORDER BY polled_at, poll_id)
)
SELECT first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, symbol,
    min(polled_at) AS started_at, max(polled_at) AS last_failed_at, count(*) AS n_failed,
    count(*) - count(http_status) AS n_timeouts,
    last(next_at ORDER BY polled_at, poll_id) AS recovered_at
FROM polls
WHERE http_status IS DISTINCT FROM 200
GROUP BY symbol, successes
