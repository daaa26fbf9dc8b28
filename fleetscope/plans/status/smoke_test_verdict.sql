-- uses: readable_polls, awaited_apps, status_units, latest_results
WITH tested AS (
    SELECT model, unit, app_pos, seq AS result_seq,
           coalesce(contains(chr(10) || stdout, chr(10) || 'status: completed'), false) AS passes
    FROM (SELECT model, app, min(pos) AS app_pos FROM awaited_apps GROUP BY ALL) JOIN status_units USING (model, app)
    LEFT JOIN (SELECT model, unit, seq, stdout FROM latest_results WHERE command = 'smoke-test') USING (model, unit)
)
SELECT model, CASE WHEN bool_or(NOT passes) THEN 'fail' ELSE 'pass' END AS verdict, count(unit)::INT AS units,
       count(*) FILTER (passes)::INT AS passed, count(unit) FILTER (result_seq IS NULL)::INT AS missing,
       first(unit ORDER BY app_pos, unit) FILTER (NOT passes) AS first_failure
FROM deployments JOIN recipes USING (recipe) JOIN readable_polls USING (model) LEFT JOIN tested USING (model)
WHERE is_current
GROUP BY model
