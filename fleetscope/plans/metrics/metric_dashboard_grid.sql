-- uses: metric_points
SELECT target_id, to_timestamp(minute * 60) AS grid_ts,
       arg_max(reading, ts) FILTER (metric = 'cpu_percent') AS cpu_percent,
       arg_max(reading, ts) FILTER (metric = 'mem_percent') AS mem_percent,
       arg_max(reading, ts) FILTER (metric = 'disk_percent') AS disk_percent
FROM (SELECT *, epoch_us(ts) // 60000000 + unnest(range(7)) AS minute
      FROM metric_points WHERE metric IN ('cpu_percent', 'mem_percent', 'disk_percent'))
WHERE minute * 60000000 - epoch_us(ts) BETWEEN 0 AND 299999999
GROUP BY target_id, minute
