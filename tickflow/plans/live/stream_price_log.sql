-- uses: parse_ticks
SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS logged_at, symbol, printf('%.2f', price) AS price_text
FROM parse_ticks
