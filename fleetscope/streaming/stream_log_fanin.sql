-- uses: parsed_log_lines
SELECT log_day, origin, level, count(*) AS n_lines, count(DISTINCT host) AS hosts, count(DISTINCT model) AS models,
       sum(coalesce(length(message), 0))::BIGINT AS message_chars, min(ts) AS first_ts, max(ts) AS last_ts
FROM parsed_log_lines
GROUP BY ALL
