-- uses: probe_lines
SELECT line_id, line_text FROM price_log ANTI JOIN probe_lines USING (line_text)
