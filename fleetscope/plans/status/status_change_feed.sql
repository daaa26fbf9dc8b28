-- uses: readable_polls, polled_units
WITH earlier AS (
    SELECT next_seq AS seq, app, unit, machine, public_address, true AS listed
    FROM polled_units
    JOIN (SELECT seq, lead(seq) OVER (PARTITION BY model ORDER BY ts, seq) AS next_seq FROM readable_polls) USING (seq)
), compared AS (
    SELECT seq, app, unit, earlier.listed, later.pos,
           unnest(['added', 'removed', 'machine', 'address']) AS change_kind,
           unnest([NULL, NULL, earlier.machine, earlier.public_address]) AS old_value,
           unnest([NULL, NULL, later.machine, later.public_address]) AS new_value
    FROM earlier FULL JOIN polled_units AS later USING (seq, app, unit)
)
SELECT seq, app, unit, change_kind, model, ts, old_value, new_value
FROM compared JOIN readable_polls USING (seq)
WHERE CASE WHEN listed IS NULL THEN change_kind = 'added' WHEN pos IS NULL THEN change_kind = 'removed'
           ELSE old_value IS DISTINCT FROM new_value END
