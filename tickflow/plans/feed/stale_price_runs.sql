-- uses: parse_ticks
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY epoch_s, msg_id)
        - row_number() OVER (PARTITION BY symbol, price ORDER BY epoch_s, msg_id) AS others_before
    FROM parse_ticks
)
SELECT first(msg_id ORDER BY epoch_s, msg_id) AS first_msg_id, symbol, min(ts) AS first_ts,
    max(ts) AS last_ts, price, count(*) AS n_ticks
FROM numbered
GROUP BY symbol, price, others_before
HAVING last_ts >= first_ts + INTERVAL 60 SECOND
