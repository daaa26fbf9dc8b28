-- uses: balancer_addresses
WITH kept AS (
    SELECT * FROM scrape_targets
    WHERE job <> 'api-endpoints'
       OR concat(labels['__meta_kubernetes_namespace'], ';', labels['__meta_kubernetes_service_name'], ';',
                 labels['__meta_kubernetes_endpoint_port_name']) = 'default;kubernetes;https'
), originals AS (
    SELECT target_id, job, unnest(map_keys(labels)) AS name, coalesce(unnest(map_values(labels)), '') AS text FROM kept
), writes AS (
    SELECT target_id, name, text, 0 AS step FROM originals
    UNION ALL
    SELECT target_id, name[30:], text, 1 FROM originals
    WHERE job IN ('nodes', 'containers') AND starts_with(name, '__meta_kubernetes_node_label_') AND length(name) > 29
    UNION ALL
    SELECT target_id, '__address__', endpoint, 2 FROM kept JOIN balancer_addresses USING (model)
    WHERE job IN ('nodes', 'containers') AND endpoint IS NOT NULL
    UNION ALL
    SELECT target_id, '__metrics_path__',
           '/api/v1/nodes/' || text || '/proxy/metrics' || if(job = 'containers', '/cadvisor', ''), 3
    FROM originals WHERE job IN ('nodes', 'containers') AND name = '__meta_kubernetes_node_name' AND text <> ''
)
SELECT target_id, name AS label_name, arg_max(text, step) AS label_value, model, job
FROM writes JOIN kept USING (target_id)
GROUP BY target_id, name, model, job
