WITH targets AS (
    SELECT target_id, job,
           coalesce(CASE WHEN job IN ('nodes', 'containers')
                        AND map_contains(labels, '__meta_kubernetes_node_label_zone')
                         THEN labels['__meta_kubernetes_node_label_zone'] ELSE labels['zone'] END, '') AS zone
    FROM scrape_targets
    WHERE job <> 'api-endpoints'
       OR (labels['__meta_kubernetes_namespace'] = 'default' AND labels['__meta_kubernetes_service_name'] = 'kubernetes'
           AND labels['__meta_kubernetes_endpoint_port_name'] = 'https')
)
SELECT model, job, zone, metric, to_timestamp(epoch_us(ts) // 30000000 * 30) AS window_start, count(*) AS n,
       min(reading) AS min_value, max(reading) AS max_value, sum(reading) AS sum_value, avg(reading) AS mean_value,
       last(reading ORDER BY ts, seq) AS latest_value
FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(reading)) JOIN targets USING (target_id)
GROUP BY ALL
