-- uses: parse_ticks parse_ticker_responses load_price_log purge_probe_lines
WITH observations AS (
    SELECT symbol, ts, price, 'topic' AS origin, 1 AS trust, msg_id AS serial FROM parse_ticks
    UNION ALL
    SELECT symbol, date_trunc('second', polled_at), price, 'poll', 2, poll_id
    FROM parse_ticker_responses WHERE outcome = 'ok'
    UNION ALL
    SELECT symbol, ts, price, 'log', 3, line_id
    FROM load_price_log SEMI JOIN purge_probe_lines USING (line_id)
)
SELECT symbol, ts, first(price ORDER BY trust, serial DESC) AS price,
    first(origin ORDER BY trust) AS origin, count(*) AS n_observations
FROM observations
GROUP BY symbol, ts
