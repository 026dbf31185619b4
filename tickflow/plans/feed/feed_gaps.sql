-- uses: parse_ticks
SELECT *, date_diff('second', gap_start, gap_end) AS gap_s, gap_s // 10 - 1 AS missed_polls
FROM (
    SELECT symbol, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS gap_start, ts AS gap_end
    FROM parse_ticks
)
WHERE gap_s > 30
