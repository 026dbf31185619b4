-- uses: load_price_log parse_ticks
SELECT line_id, entry.price AS log_price, msg_id, tick.price AS tick_price,
    CASE
        WHEN msg_id IS NULL THEN 'unmatched'
        WHEN abs(entry.price - tick.price) <= 0.005 + 0.005 * abs(tick.price) THEN 'agrees'
        ELSE 'differs'
    END AS verdict
FROM (SELECT *, unnest(range(-10, 11)) AS shift FROM load_price_log) AS entry
LEFT JOIN parse_ticks AS tick
    ON tick.symbol = entry.symbol AND tick.ts = entry.ts + to_seconds(shift)
QUALIFY row_number() OVER (
    PARTITION BY line_id ORDER BY msg_id IS NULL, abs(shift), shift, msg_id) = 1
