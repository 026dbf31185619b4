-- uses: parse_ticks
WITH compared AS (
    SELECT msg_id, symbol, ts, price, median(price) OVER recent AS median_price
    FROM parse_ticks
    WINDOW recent AS (
        PARTITION BY symbol ORDER BY epoch_s, msg_id ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 21
)
SELECT *, price / median_price - 1 AS deviation
FROM compared
WHERE median_price > 0 AND abs(deviation) > 0.05
