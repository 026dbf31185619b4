-- uses: bar_series
WITH steps AS (
    SELECT symbol, bar_time, bar_time::DATE AS bar_date,
        epoch(bar_time - lag(bar_time) OVER (PARTITION BY symbol, bar_date ORDER BY bar_time))
            AS gap_s
    FROM bar_series
)
SELECT symbol, bar_date, count(*) AS n_bars, min(bar_time) AS first_bar, max(bar_time) AS last_bar,
    count(*) FILTER (gap_s > 10) AS n_gaps,
    coalesce(sum(ceil(gap_s / 10) - 1), 0)::BIGINT AS n_missing,
    max(gap_s) FILTER (gap_s > 10) AS longest_gap_s
FROM steps
GROUP BY symbol, bar_date
