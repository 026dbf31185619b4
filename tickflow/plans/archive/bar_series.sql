SELECT symbol, bar_time, last(ma1 ORDER BY file_id, ma1) AS ma1, max(file_id) AS file_id,
    count(*) AS n_copies, count(DISTINCT ma1) AS n_values
FROM raw_bars
WHERE bar_time IS NOT NULL AND symbol IS NOT NULL AND isfinite(ma1)
GROUP BY symbol, bar_time
