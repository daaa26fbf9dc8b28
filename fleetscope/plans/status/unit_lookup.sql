-- uses: status_units, status_machines
SELECT model, unit, units.ts IS NOT NULL AS listed, workload_status, units.agent_status, machine,
       machines.agent_status AS machine_status
FROM (SELECT DISTINCT model, unit, split_part(unit, '/', 1) AS app FROM action_results WHERE unit IS NOT NULL)
LEFT JOIN status_units AS units USING (model, app, unit)
LEFT JOIN status_machines AS machines USING (model, machine)
