-- uses: parsed_log_lines
SELECT model, to_timestamp(epoch_us(ts) // 300000000 * 300) AS window_start, count(*) AS n_lines,
       count(*) FILTER (regexp_matches(message, '(?i)error|fail|timeout')
                        AND NOT regexp_matches(message, '(?i)ignored')) AS trouble_lines,
       trouble_lines / n_lines AS trouble_share
FROM parsed_log_lines
WHERE model IS NOT NULL
GROUP BY model, window_start
