-- uses: parse_ticks
WITH moves AS (
    SELECT date_trunc('hour', ts) AS hour_start, symbol,
        first(price ORDER BY epoch_s, msg_id) AS first_price,
        last(price ORDER BY epoch_s, msg_id) AS last_price,
        last_price / first_price - 1 AS pct_change
    FROM parse_ticks WHERE price > 0 GROUP BY hour_start, symbol
)
SELECT hour_start, (row_number() OVER ranking)::INT AS place, symbol, first_price, last_price,
    pct_change
FROM moves
WINDOW ranking AS (PARTITION BY hour_start ORDER BY abs(pct_change) DESC, symbol)
QUALIFY place <= 5
