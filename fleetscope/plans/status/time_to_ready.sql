-- uses: awaited_apps, polled_units
WITH RECURSIVE sightings AS (
    SELECT model, awaited_apps.pos, list(ts) AS times
    FROM awaited_apps JOIN polled_units USING (model, app)
    WHERE unit = app || '/0' AND workload_status = 'active' GROUP BY ALL
), passed AS (
    SELECT model, pos, list_min(times) AS passed_at FROM sightings WHERE pos = 0
    UNION ALL
    SELECT next.model, next.pos, list_min(list_filter(times, lambda seen: seen >= passed_at))
    FROM passed JOIN sightings AS next ON next.model = passed.model AND next.pos = passed.pos + 1
)
SELECT model, pos, app, passed_at,
       floor((epoch_us(passed_at) - epoch_us(created_at)) / 1e6)::BIGINT AS seconds_after_start
FROM awaited_apps JOIN deployments USING (model) LEFT JOIN passed USING (model, pos)
