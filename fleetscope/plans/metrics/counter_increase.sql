-- uses: metric_points
SELECT target_id, to_timestamp(epoch_us(ts) // 300000000 * 300) AS window_start,
       sum(if(reading < before, reading, reading - before)) AS increase,
       count(*) FILTER (reading < before)::INT AS resets,
       increase / (sum(micros) / 1e6) AS per_second
FROM (SELECT *, lag(reading) OVER series AS before, epoch_us(ts) - epoch_us(lag(ts) OVER series) AS micros
      FROM metric_points WHERE metric = 'requests_total' WINDOW series AS (PARTITION BY target_id ORDER BY ts))
WHERE before IS NOT NULL
GROUP BY target_id, window_start
