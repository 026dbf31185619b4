-- uses: probe_lines
SELECT probe_id, count(line_id) AS n_lines, min(line_id) AS first_line_id, n_lines > 0 AS delivered
FROM probe_lines LEFT JOIN price_log USING (line_text)
GROUP BY probe_id
