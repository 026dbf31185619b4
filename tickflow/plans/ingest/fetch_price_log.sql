-- uses: parse_ticker_responses
SELECT strftime(polled_at, '%Y-%m-%d %H:%M:%S') AS logged_at, symbol,
    printf('%.2f', price) AS price_text
FROM parse_ticker_responses
WHERE outcome = 'ok'
