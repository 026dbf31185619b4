WITH split AS (SELECT line_id, string_split(line_text, ',') AS fields FROM price_log)
SELECT line_id, fields[1] AS logged_at, fields[2] AS symbol, try_cast(fields[3] AS DOUBLE) AS price
FROM split
WHERE len(fields) = 3 AND isfinite(price)
    AND regexp_full_match(fields[3], ' *-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)? *')
