-- uses: parse_ticks
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY est_ticks DESC, symbol))::INT AS place,
    (sum(est_ticks) OVER (PARTITION BY hour_start))::BIGINT AS hour_ticks, symbol, est_ticks
FROM (
    SELECT date_trunc('hour', arrived_at) AS hour_start, symbol, count(*) AS est_ticks
    FROM parse_ticks GROUP BY ALL
)
QUALIFY place <= 5
