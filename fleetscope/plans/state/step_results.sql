-- uses: state_store_upsert
SELECT model, recipe, step, left(short_key, -length('.result')) AS phase, state_value AS result, ts AS reported_at,
       (SELECT count(DISTINCT seq) FROM kv_log
        WHERE op = 'set' AND kv_log.model = state.model AND kv_log.state_key = state.state_key) AS runs
FROM state_store_upsert AS state
WHERE step IS NOT NULL AND short_key LIKE '%.result'
