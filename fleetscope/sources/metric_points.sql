-- For each instant of a series, the finite reading that arrived last.
SELECT target_id, metric, ts, arg_max(reading, seq) AS reading
FROM metric_samples
WHERE isfinite(reading)
GROUP BY ALL
