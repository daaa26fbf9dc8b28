-- uses: network_requests, current_resources, first_named_resources
WITH named AS (
    SELECT wanted.*, id
    FROM (SELECT model, net_name, net_name = min(net_name) OVER (PARTITION BY model) AS is_first,
                 unnest(['network', 'subnet', 'router']) AS kind,
                 unnest([net_name, net_name || '_subnet', 'provider-router']) AS res_name
          FROM network_requests WHERE is_external AND problem IS NULL) AS wanted
    LEFT JOIN first_named_resources USING (model, kind, res_name)
), items AS (
    SELECT * FROM named
    UNION ALL
    SELECT model, net_name, is_first, 'gateway', NULL,
           (SELECT arg_min(resource_id, pos) FROM current_resources AS port
            WHERE port.model = named.model AND port.kind = 'port' AND detail = 'network:router_gateway'
                AND parent_id = id)
    FROM named WHERE kind = 'network'
)
SELECT model, net_name, kind AS item, res_name,
       CASE WHEN id IS NOT NULL OR (kind = 'router' AND NOT is_first) THEN 'reuse' ELSE 'create' END AS decision,
       id AS existing_id
FROM items
