-- uses: status_units, status_machines
SELECT model, app, count(*)::INT AS units, (count(*) - count(zone))::INT AS unzoned,
       count(DISTINCT zone)::INT AS zone_count,
       first(zone ORDER BY held DESC, zone) AS top_zone, max(held)::INT AS top_units,
       max(held) = count(*) AS single_zone
FROM (SELECT u.model, app, zone, count(zone) OVER (PARTITION BY u.model, app, zone) AS held
      FROM status_units AS u
      LEFT JOIN status_machines AS m ON m.model = u.model AND m.machine = string_split(u.machine, '/')[1])
GROUP BY model, app
HAVING count(*) >= 2
