-- uses: priced_lines
SELECT logged_at, symbol, price FROM priced_lines ORDER BY line_id DESC LIMIT 1
