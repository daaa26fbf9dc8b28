-- uses: polled_apps, status_units
SELECT model, app, count(unit)::INT AS unit_count, coalesce(string_agg(unit, ',' ORDER BY unit), '') AS unit_names
FROM polled_apps LEFT JOIN status_units USING (model, app)
WHERE is_current
GROUP BY model, app
