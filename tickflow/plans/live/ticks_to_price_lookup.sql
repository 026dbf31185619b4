-- uses: parse_ticks
WITH stop AS (
    SELECT min(msg_id) AS msg_id FROM tick_messages WHERE arrived_at >= '2025-03-11 00:00:00'
)
SELECT row_number() OVER (ORDER BY msg_id) AS entry_no,
    strftime(ts, '%Y-%m-%d %H:%M:%S') AS logged_at, symbol, printf('%.2f', price) AS price_text,
    msg_id = max(msg_id) OVER () OR msg_id IS NOT DISTINCT FROM
        (SELECT max(msg_id) FROM parse_ticks WHERE msg_id < (FROM stop)) AS served
FROM parse_ticks
