-- uses: latest_results, balancer_addresses, model_templates
SELECT model,
       CASE WHEN endpoint IS NULL THEN 'no_endpoint' WHEN coalesce(password, '') = '' THEN 'no_password'
            WHEN body IS NULL THEN 'no_template' ELSE 'rendered' END AS outcome,
       endpoint,
       CASE WHEN outcome = 'rendered' THEN list_reduce(
           list_transform(string_split(body, 'API_ENDPOINT'), lambda piece: replace(piece, 'API_PASSWORD', password)),
           lambda so_far, piece: so_far || endpoint || piece) END AS config
FROM deployments
LEFT JOIN balancer_addresses USING (model)
LEFT JOIN (SELECT model, split_part(reply, ',', 1) AS password FROM latest_results
           WHERE unit = 'control/0' AND command = 'auth-record') USING (model)
LEFT JOIN (SELECT * FROM model_templates WHERE file_name = 'scrape.yaml') USING (model)
WHERE list_contains(addons, 'metricstack')
