-- uses: awaited_apps, status_units
WITH blockers AS (
    SELECT model, first(app ORDER BY awaited.pos) FILTER (workload_status = 'error') AS broken,
           first(app ORDER BY awaited.pos) FILTER (workload_status IS DISTINCT FROM 'active') AS waiting
    FROM (SELECT *, app || '/0' AS unit FROM awaited_apps) AS awaited LEFT JOIN status_units USING (model, app, unit)
    GROUP BY model
)
SELECT model, CASE WHEN broken IS NOT NULL THEN 'error' WHEN waiting IS NOT NULL THEN 'pending'
           ELSE 'ready' END AS verdict,
       coalesce(broken, waiting) AS blocking_app, (broken IS NOT NULL)::INT AS return_code,
       waiting IS NULL AS is_complete
FROM deployments JOIN recipes USING (recipe) LEFT JOIN blockers USING (model)
