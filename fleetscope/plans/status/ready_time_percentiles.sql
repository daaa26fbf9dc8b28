-- uses: readable_polls, awaited_apps, polled_units
WITH held_up AS (
    SELECT seq FROM readable_polls JOIN awaited_apps USING (model)
    ANTI JOIN (SELECT seq, app FROM polled_units WHERE unit = app || '/0' AND workload_status = 'active')
        USING (seq, app)
), waits AS (
    SELECT recipe, coalesce(cloud, '') AS cloud,
           floor((epoch_us(ready_at) - epoch_us(created_at)) / 1e6)::BIGINT AS seconds
    FROM deployments JOIN recipes USING (recipe)
    LEFT JOIN (SELECT model, min(ts) AS ready_at FROM readable_polls ANTI JOIN held_up USING (seq) GROUP BY model)
        USING (model)
)
SELECT recipe, cloud, n_deployments, n_ready, sorted[(50 * n_ready + 99) // 100] AS p50_seconds,
       sorted[(90 * n_ready + 99) // 100] AS p90_seconds, sorted[(99 * n_ready + 99) // 100] AS p99_seconds
FROM (SELECT recipe, cloud, count(*) AS n_deployments, count(seconds) AS n_ready,
             list(seconds ORDER BY seconds NULLS LAST) AS sorted
      FROM waits GROUP BY ALL)
