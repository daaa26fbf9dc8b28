WITH newest AS (
    SELECT *, nullif(regexp_extract(state_key, '(?s)^deploy\.[^.]+\.(.+)$', 1), '') AS rest,
           regexp_matches(rest, '^[0-9]{2}_') AND contains(rest, '.') AS has_step
    FROM kv_log WHERE op = 'set' AND state_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model, state_key ORDER BY ts DESC, seq DESC) = 1
)
SELECT model, state_key, CASE WHEN rest IS NOT NULL THEN split_part(state_key, '.', 2) END AS recipe,
       CASE WHEN has_step THEN split_part(rest, '.', 1) END AS step,
       CASE WHEN has_step THEN rest[strpos(rest, '.') + 1:] ELSE rest END AS short_key, state_value, ts, seq
FROM newest
