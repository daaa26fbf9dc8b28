-- uses: parsed_log_lines
SELECT '/' || string_split_regex(fields[2], '[/?]')[2] AS route,
       ts - to_microseconds((epoch_us(ts) % 3600000000 + 3600000000) % 3600000000) AS hour_start,
       count(*) AS requests, count(*) FILTER (fields[3] LIKE '5%') AS server_errors, count(ms) AS timed,
       avg(ms) AS mean_ms, list_sort(list(ms) FILTER (ms IS NOT NULL))[(count(ms) * 95 + 99) // 100] AS p95_ms
FROM (SELECT ts, string_split(string_split_regex(message, '\r?\n')[1], ' ') AS fields,
             CASE WHEN regexp_full_match(fields[4], '[0-9]{1,9}ms') THEN fields[4][:-3]::BIGINT END AS ms
      FROM parsed_log_lines)
WHERE regexp_full_match(fields[1], '[A-Z]+') AND starts_with(fields[2], '/')
  AND regexp_full_match(fields[3], '[0-9]{3}')
GROUP BY route, hour_start
