-- uses: timed_ticks parse_ticker_responses
WITH prices AS (
    SELECT symbol, ts, price AS tick FROM timed_ticks WHERE on_time
    UNION ALL BY NAME
    SELECT symbol, polled_at AS ts, price AS poll FROM parse_ticker_responses WHERE outcome = 'ok'
)
SELECT symbol, date_trunc('minute', ts) AS minute_start, count(tick) AS n_ticks,
    avg(tick) AS tick_mean, count(poll) AS n_polls, avg(poll) AS poll_mean
FROM prices
WHERE minute_start + INTERVAL 180 SECOND <= (SELECT max(ts) FROM prices WHERE tick IS NOT NULL)
    AND minute_start + INTERVAL 180 SECOND <= (SELECT max(ts) FROM prices WHERE poll IS NOT NULL)
GROUP BY symbol, minute_start
