-- uses: bar_series symbol_correlation
WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there
    FROM symbol_correlation WHERE n_minutes >= 30 AND correlation >= 0.5
), reach AS (
    SELECT symbol, symbol AS here FROM bar_series
    UNION
    SELECT symbol, there FROM reach JOIN links USING (here)
)
SELECT symbol, min(here) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
