-- uses: model_parts, model_answers, status_units
SELECT DISTINCT model, app, url, public_address AS address, replace(url, 'PUBLIC_IP', public_address) AS endpoint
FROM (SELECT model, unnest(links, recursive := true) FROM model_parts) AS links
LEFT JOIN model_answers USING (model, input_key)
LEFT JOIN (SELECT * FROM status_units WHERE pos = 0) USING (model, app)
WHERE app IS NOT NULL AND url IS NOT NULL AND (links.input_key IS NULL OR answer = input_value)
