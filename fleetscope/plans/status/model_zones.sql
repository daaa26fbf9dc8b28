-- uses: readable_polls, status_machines
SELECT model, count(DISTINCT zone)::INT AS zone_count,
       coalesce(string_agg(DISTINCT zone, ', ' ORDER BY zone), '') AS zones,
       min(zone) AS first_zone, (count(machine) - count(zone))::INT AS unzoned
FROM readable_polls LEFT JOIN status_machines USING (model)
WHERE is_current
GROUP BY model
