-- One row per readable status document and machine.
-- uses: readable_polls
SELECT seq, ts, model, is_current, machine, (place - 1)::INT AS pos,
       body ->> '$."juju-status".current' AS agent_status, body ->> '$.hardware' AS hardware
FROM (SELECT seq, ts, model, is_current, unnest(json_keys(doc, '$.machines')) AS machine,
             generate_subscripts(json_keys(doc, '$.machines'), 1) AS place,
             unnest(json_extract(doc, '$.machines.*')) AS body
      FROM readable_polls)
