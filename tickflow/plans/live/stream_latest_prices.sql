-- uses: timed_ticks
SELECT symbol, msg_id, ts, price, count(*) OVER (PARTITION BY symbol) AS n_ticks
FROM timed_ticks
WHERE delay_s >= 0
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY epoch_s DESC, msg_id DESC) = 1
