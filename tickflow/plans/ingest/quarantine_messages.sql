-- uses: decoded_messages
SELECT msg_id, reason, coalesce(octet_length(payload), 0)::INT AS n_bytes
FROM decoded_messages
WHERE reason IS NOT NULL
