SELECT r.seq, r.model, r.state_key, CASE WHEN w.seq IS NULL THEN r.fallback ELSE w.state_value END AS read_value,
       w.seq AS write_seq
FROM kv_log AS r
LEFT JOIN kv_log AS w ON w.op = 'set' AND w.model = r.model AND w.state_key = r.state_key AND w.ts <= r.ts
WHERE r.op = 'get'
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY w.ts DESC, w.seq DESC) = 1
