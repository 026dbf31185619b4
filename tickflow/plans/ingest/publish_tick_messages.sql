-- uses: response_objects
SELECT poll_id, concat_ws(',', (epoch_us(polled_at) * 0.000001)::VARCHAR, symbol,
    json_extract_string(object, '$.price')) AS payload
FROM response_objects
WHERE json_type(object, '$.price') = 'VARCHAR'
