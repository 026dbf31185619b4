-- uses: bar_series
SELECT symbol, bar_time, (count(*) OVER frame)::INT AS n_points,
    CASE WHEN bar_no > 1 THEN regr_slope(ma1, bar_no) OVER frame END AS slope_6
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS bar_no FROM bar_series)
WINDOW frame AS (PARTITION BY symbol ORDER BY bar_time ROWS 5 PRECEDING)
