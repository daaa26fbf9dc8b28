-- uses: polled_units, status_machines
SELECT m.model, m.machine, cores, mem_mb, max(ts) AS last_used_at
FROM status_machines AS m
LEFT JOIN polled_units AS u ON u.model = m.model AND string_split(u.machine, '/')[1] = m.machine
WHERE m.agent_status = 'started'
GROUP BY ALL
HAVING bool_or(is_current) IS NOT TRUE
