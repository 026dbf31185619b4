-- uses: build_features
WITH first_series AS (
    SELECT symbol, bar_time, last(ma1 ORDER BY file_id, ma1) AS ma1
    FROM raw_bars JOIN bar_files USING (file_id)
    WHERE written_at < '2024-01-01'
        AND bar_time IS NOT NULL AND symbol IS NOT NULL AND isfinite(ma1)
    GROUP BY symbol, bar_time
), first_load AS (
    SELECT symbol, bar_time,
        lag(ma1) OVER bars > 0 AND lead(ma1, 3) OVER bars IS NOT NULL
        AND min(ma1) OVER (bars ROWS 5 PRECEDING) < max(ma1) OVER (bars ROWS 5 PRECEDING)
            AS is_complete
    FROM first_series
    WINDOW bars AS (PARTITION BY symbol ORDER BY bar_time)
)
SELECT build_features.*, coalesce(is_complete, false) AS in_first_load
FROM build_features LEFT JOIN first_load USING (symbol, bar_time)
