-- uses: polled_units
SELECT model, app, unit, try_cast(regexp_extract(unit, '/([0-9]{1,9})$', 1) AS INT) AS unit_no, pos,
       workload_status, agent_status, machine, public_address, ts
FROM polled_units WHERE is_current
