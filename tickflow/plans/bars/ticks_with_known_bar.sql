-- uses: parse_ticks ticks_in_bars
WITH bar AS (
    SELECT symbol, bar_time, bar_time + INTERVAL 180 SECOND AS known_at, avg(price) AS ma1
    FROM ticks_in_bars WHERE on_time GROUP BY ALL
)
SELECT msg_id, tick.symbol, ts, price, bar_time, ma1
FROM parse_ticks AS tick ASOF LEFT JOIN bar ON tick.symbol = bar.symbol AND ts >= known_at
