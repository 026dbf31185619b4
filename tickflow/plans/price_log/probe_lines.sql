SELECT probe_id,
    concat_ws(',', strftime(sent_at, '%Y-%m-%d %H:%M:%S'), symbol, price_text) AS line_text
FROM smoke_probes
