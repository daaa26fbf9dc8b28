-- uses: current_resources, first_named_resources
SELECT model, kind, res_name, coalesce(copies, 0) AS existing, id AS existing_id, (id IS NULL)::INT AS to_create
FROM (SELECT DISTINCT model, want.*
      FROM (SELECT model, unnest(wanted) AS want FROM deployments JOIN recipes USING (recipe)))
LEFT JOIN first_named_resources USING (model, kind, res_name)
WHERE kind <> 'floating_ip' AND res_name IS NOT NULL
UNION ALL
SELECT model, 'floating_ip', '*', count(resource_id)::INT, NULL, greatest(10 - count(resource_id), 0)::INT
FROM deployments JOIN recipes USING (recipe)
LEFT JOIN (SELECT * FROM current_resources WHERE kind = 'floating_ip') USING (model)
WHERE virt = 'kvm'
GROUP BY model
