-- uses: response_objects
WITH members AS (SELECT *, json_extract_string(object, '$.price') AS member FROM response_objects)
SELECT poll_id, polled_at, symbol,
    CASE
        WHEN coalesce(body, '') = '' THEN 'no_body'
        WHEN object IS NULL THEN 'not_object'
        WHEN member IS NULL THEN 'no_price'
        WHEN regexp_full_match(member, ' *-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)? *')
            AND isfinite(try_cast(member AS DOUBLE)) THEN 'ok'
        ELSE 'bad_price'
    END AS outcome,
    CASE WHEN outcome = 'ok' THEN try_cast(member AS DOUBLE) END AS price
FROM members
