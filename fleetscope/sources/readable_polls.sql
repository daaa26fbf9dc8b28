-- Every readable status document once; is_current marks each model's latest.
SELECT *, row_number() OVER (PARTITION BY model ORDER BY ts DESC, seq DESC) = 1 AS is_current
FROM (SELECT DISTINCT seq, ts, model, CASE WHEN json_valid(doc) THEN doc END AS doc FROM status_docs)
WHERE json_type(doc, '$.applications') = 'OBJECT'
