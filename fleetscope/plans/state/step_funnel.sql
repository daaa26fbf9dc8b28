WITH finishes AS (
    SELECT model, recipe, created_at, string_split(state_key, '.')[-3] AS step, min(ts) AS finished_at
    FROM kv_log JOIN deployments USING (model)
    WHERE op = 'set' AND regexp_matches(step, '^[0-9]{2}_')
      AND state_key = 'deploy.' || recipe || '.' || step || '.after-deploy.result'
    GROUP BY ALL
), steps AS (
    SELECT *, step = max(step) OVER (PARTITION BY model) AS is_last,
           greatest((epoch_us(finished_at) - epoch_us(lag(finished_at, 1, created_at)
                                                          OVER (PARTITION BY model ORDER BY step)))
                    // 1000000, 0) AS seconds
    FROM finishes
)
SELECT recipe, step, count(*) AS finished, count(*) FILTER (is_last) AS stopped_here,
       count(*) / (SELECT count(*) FROM deployments WHERE deployments.recipe = steps.recipe) AS finish_rate,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM steps
GROUP BY recipe, step
