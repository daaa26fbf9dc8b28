SELECT step_seconds, model, metric,
       to_timestamp(epoch_us(ts) // 1000000 // step_seconds * step_seconds) AS bucket_start,
       count(*) AS n, min(reading) AS min_value, max(reading) AS max_value, sum(reading) AS sum_value,
       avg(reading) AS mean_value, last(reading ORDER BY ts, seq) AS latest_value
FROM (SELECT DISTINCT *, unnest([30, 300, 3600]) AS step_seconds FROM metric_samples WHERE isfinite(reading))
GROUP BY ALL
