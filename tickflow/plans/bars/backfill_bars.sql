-- uses: parse_ticks
WITH copies AS (
    SELECT width_s, symbol, price,
        time_bucket(to_seconds(slide_s), ts) - to_seconds(slide_s * unnest(range(6))) AS bar_time
    FROM (SELECT *, unnest([60, 3600]) AS width_s, unnest([10, 600]) AS slide_s FROM parse_ticks)
)
SELECT width_s, symbol, bar_time, bar_time + to_seconds(width_s) AS bar_end, count(*) AS n_ticks,
    avg(price) AS ma1
FROM copies
GROUP BY width_s, symbol, bar_time
