SELECT line_id, (row_number() OVER (ORDER BY line_id DESC))::INT AS from_end, line_text,
    EXISTS (FROM smoke_probes WHERE contains(line_text, symbol || ',' || price_text)) AS has_probe
FROM (FROM price_log ORDER BY line_id DESC LIMIT 10)
