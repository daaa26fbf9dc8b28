-- uses: parsed_log_lines
SELECT (3 - grouping(model) - grouping(host) - grouping(level))::INT AS depth, model, host, level,
       count(*) AS n_lines, min(ts) AS first_ts, max(ts) AS last_ts
FROM parsed_log_lines
GROUP BY ROLLUP (model, host, level)
HAVING count(*) > 0
