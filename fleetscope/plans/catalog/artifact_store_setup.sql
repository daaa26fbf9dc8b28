-- uses: model_answers, model_templates, model_zones
SELECT model,
       CASE WHEN length(answer) > 14 THEN 'name_too_long'
            WHEN list_count(clouds) > 0 AND NOT coalesce(list_contains(clouds, cloud), false) THEN 'cloud_refused'
            WHEN first_zone IS NULL THEN 'no_zone' ELSE 'planned' END AS outcome,
       answer AS release_name, first_zone AS zone,
       CASE WHEN outcome = 'planned' THEN replace(body, 'ZONE', first_zone) END AS storage_class
FROM (SELECT *, (SELECT clouds FROM recipes WHERE recipe = 'artifacts') AS clouds FROM deployments)
LEFT JOIN (SELECT * FROM model_answers WHERE input_key = 'RELEASE_NAME') USING (model)
LEFT JOIN (SELECT * FROM model_templates WHERE file_name = 'storage.yaml') USING (model)
LEFT JOIN model_zones USING (model)
WHERE list_contains(addons, 'artifacts')
