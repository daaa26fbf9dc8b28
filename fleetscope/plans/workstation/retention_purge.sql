SELECT host, file_name, (row_number() OVER (PARTITION BY host ORDER BY file_name DESC))::INT AS age_rank,
       coalesce(strlen(last(body ORDER BY ts, seq)), 0) AS size_bytes
FROM config_files
WHERE starts_with(file_name, 'config.backup.')
GROUP BY host, file_name
QUALIFY age_rank > 10
