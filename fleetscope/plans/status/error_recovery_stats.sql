-- uses: unit_status_runs
SELECT coalesce(recipe, '') AS recipe, app, count(*) AS incidents, count(*) - count(seconds) AS open_incidents,
       count(DISTINCT model) AS models, avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds NULLS LAST)[(count(seconds) + 1) // 2] AS median_seconds,
       max(seconds) AS max_seconds
FROM (SELECT *, (epoch_us(next_ts) - epoch_us(first_ts)) // 1000000 AS seconds FROM unit_status_runs)
LEFT JOIN deployments USING (model)
WHERE workload_status = 'error'
GROUP BY 1, 2
