WITH split AS MATERIALIZED (
    SELECT *, string_split(try(decode(payload)), ',') AS fields FROM tick_messages
), numbered AS (
    SELECT *, list_transform(fields, lambda field: CASE
        WHEN regexp_full_match(field, ' *-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)? *')
            AND isfinite(try_cast(field AS DOUBLE))
        THEN try_cast(field AS DOUBLE) END) AS numbers
    FROM split
)
SELECT msg_id, arrived_at, payload, numbers[1] AS epoch_s, fields[2] AS symbol, numbers[3] AS price,
    CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN fields IS NULL THEN 'encoding'
        WHEN len(fields) <> 3 THEN 'field_count'
        WHEN epoch_s IS NULL OR epoch_s < 0 OR epoch_s >= 1e10 THEN 'epoch'
        WHEN symbol = '' THEN 'symbol'
        WHEN price IS NULL THEN 'price'
    END AS reason
FROM numbered
