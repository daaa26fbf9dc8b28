-- The first current resource of each model, kind and name.
-- uses: current_resources
SELECT model, kind, res_name, arg_min(resource_id, pos) AS id, count(*)::INT AS copies
FROM current_resources GROUP BY ALL
