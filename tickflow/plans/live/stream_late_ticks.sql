-- uses: timed_ticks
SELECT msg_id, symbol, ts, price, delay_s, if(delay_s < 0, 'early', 'late') AS reason
FROM timed_ticks
WHERE NOT on_time
