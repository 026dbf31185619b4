SELECT file_name, bar_time, symbol, ma1
FROM raw_bars JOIN (
    FROM bar_files WHERE ends_with(file_name, '.parquet') AND size_bytes <> 466
    ORDER BY file_name, file_id LIMIT 5
) USING (file_id)
