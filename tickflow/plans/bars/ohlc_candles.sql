-- uses: parse_ticks
SELECT width_s, symbol, time_bucket(to_seconds(width_s), ts) AS candle_time,
    first(price ORDER BY epoch_s, msg_id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY epoch_s, msg_id) AS close_price,
    count(*) AS n_ticks
FROM (SELECT *, unnest([60, 3600, 86400]) AS width_s FROM parse_ticks)
GROUP BY ALL
