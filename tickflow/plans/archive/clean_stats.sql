-- uses: clean_bars
SELECT count(*) AS rows_before,
    count(*) FILTER (bar_time IS NULL OR symbol IS NULL OR ma1 IS NULL OR isnan(ma1))
        AS rows_incomplete,
    rows_before - rows_incomplete - (SELECT count(*) FROM clean_bars) AS rows_repeated,
    (SELECT count(*) FROM clean_bars) AS rows_after,
    (SELECT count(*) FROM (SELECT 1 FROM clean_bars GROUP BY symbol, bar_time HAVING count(*) > 1))
        AS conflicting_keys
FROM raw_bars
