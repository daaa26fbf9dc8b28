SELECT host, to_timestamp((epoch_us(ts) // 60000000 - back) * 60) AS window_start, count(*) AS n_lines,
       count(*) FILTER (origin = 'container') AS container_lines
FROM (SELECT DISTINCT seq, ts, host, origin, unnest(range(5)) AS back FROM log_lines WHERE host IS NOT NULL)
GROUP BY ALL
HAVING n_lines >= 50
