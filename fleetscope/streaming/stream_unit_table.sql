-- uses: polled_units
SELECT model, app, unit, min(ts) OVER (PARTITION BY model, app, unit) AS first_seen, ts AS last_seen,
       workload_status, machine, public_address, NOT is_current AS removed
FROM polled_units
QUALIFY row_number() OVER (PARTITION BY model, app, unit ORDER BY ts DESC, seq DESC) = 1
