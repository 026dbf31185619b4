SELECT DISTINCT bar_time, symbol, ma1
FROM raw_bars
WHERE bar_time IS NOT NULL AND symbol IS NOT NULL AND NOT isnan(ma1)
