-- One row per readable status document and unit.
-- uses: polled_apps
SELECT seq, ts, model, is_current, app, unit, (place - 1)::INT AS pos,
       body ->> '$."workload-status".current' AS workload_status,
       body ->> '$."juju-status".current' AS agent_status,
       body ->> '$.machine' AS machine,
       body ->> '$."public-address"' AS public_address
FROM (SELECT seq, ts, model, is_current, app, unnest(json_keys(content, '$.units')) AS unit,
             generate_subscripts(json_keys(content, '$.units'), 1) AS place,
             unnest(json_extract(content, '$.units.*')) AS body
      FROM polled_apps)
