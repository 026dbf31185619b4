-- uses: priced_lines
WITH timed AS (SELECT *, try_cast(logged_at AS TIMESTAMP) AS ts FROM priced_lines)
SELECT line_id, ts, symbol, price,
    line_id > min(line_id) OVER (PARTITION BY ts, symbol, price) AS is_repeat
FROM timed
WHERE strftime(ts, '%Y-%m-%d %H:%M:%S') = logged_at AND length(logged_at) = 19 AND symbol <> ''
