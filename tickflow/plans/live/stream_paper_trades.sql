-- uses: stream_crossover_alerts
WITH fills AS (
    SELECT a.symbol, bar_time, direction,
        min({'epoch_s': epoch_s, 'msg_id': msg_id, 'price': price}) AS tick
    FROM stream_crossover_alerts a LEFT JOIN (
        FROM timed_ticks
        WHERE on_time AND price > 0
            AND ts + INTERVAL 120 SECOND < (SELECT max(ts) FROM timed_ticks WHERE on_time)
    ) t ON t.symbol = a.symbol AND ts >= bar_time + INTERVAL 180 SECOND
    GROUP BY a.symbol, bar_time, direction
)
SELECT symbol, bar_time AS signal_time, tick.msg_id AS entry_msg_id, tick.price AS entry_price,
    sale.msg_id AS exit_msg_id, sale.price AS exit_price,
    sale.price / tick.price - 1 - 0.0001 AS trade_pnl
FROM (SELECT *, lead(tick) OVER (PARTITION BY symbol ORDER BY bar_time) AS sale FROM fills)
WHERE direction = 'up' AND tick.msg_id IS NOT NULL
