-- uses: parse_ticks
SELECT *, (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS delay_s,
    delay_s BETWEEN 0 AND 120 AS on_time
FROM parse_ticks
