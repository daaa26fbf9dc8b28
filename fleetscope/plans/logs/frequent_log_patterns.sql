-- uses: parsed_log_lines
SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS n_lines
FROM parsed_log_lines
WHERE message IS NOT NULL
GROUP BY pattern
HAVING 200 * count(*) >= (SELECT count(message) FROM parsed_log_lines)
