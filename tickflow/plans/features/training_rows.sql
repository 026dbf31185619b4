-- uses: build_features
SELECT * EXCLUDE (ma1_fwd3, label_up3), lead(ma1, 6) OVER later / ma1 - 1 AS ret_fwd,
    (ret_fwd > 0)::INT AS label, lead(bar_time, 6) OVER later AS label_time
FROM build_features
WINDOW later AS (PARTITION BY symbol ORDER BY bar_time)
QUALIFY label_time IS NOT NULL AND ma1 <> 0
