-- uses: decoded_messages
SELECT msg_id, arrived_at, epoch_s, make_timestamp(floor(epoch_s)::BIGINT * 1000000) AS ts,
    symbol, price
FROM decoded_messages
WHERE reason IS NULL
