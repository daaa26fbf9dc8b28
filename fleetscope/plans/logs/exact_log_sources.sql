-- The true counts that active_log_sources estimates.
-- uses: parsed_log_lines
SELECT days.log_day, count(DISTINCT host) FILTER (lines.log_day = days.log_day) AS hosts_day,
       count(DISTINCT model) FILTER (lines.log_day = days.log_day) AS models_day,
       count(DISTINCT host) AS hosts_week, count(DISTINCT model) AS models_week
FROM (SELECT DISTINCT log_day FROM parsed_log_lines) AS days
JOIN parsed_log_lines AS lines ON lines.log_day BETWEEN days.log_day - 6 AND days.log_day
GROUP BY days.log_day
