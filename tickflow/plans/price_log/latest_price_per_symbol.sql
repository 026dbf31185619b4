-- uses: load_price_log
SELECT symbol, line_id, ts, price, date_diff('second', ts, max(ts) OVER ()) AS age_s
FROM load_price_log
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, line_id DESC) = 1
