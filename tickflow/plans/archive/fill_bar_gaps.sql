-- uses: bar_series
WITH gaps AS (
    SELECT *, epoch(lead(bar_time) OVER (PARTITION BY symbol ORDER BY bar_time) - bar_time) AS gap_s
    FROM bar_series
)
SELECT symbol, bar_time + to_seconds(age) AS bar_time, ma1, age > 0 AS is_filled, age::INT AS age_s
FROM (SELECT *, unnest(range(0, if(gap_s <= 300, ceil(gap_s), 1)::BIGINT, 10)) AS age FROM gaps)
