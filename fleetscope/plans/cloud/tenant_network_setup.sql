-- uses: network_requests, current_resources, first_named_resources
WITH named AS (
    SELECT wanted.*, id
    FROM (SELECT model, net_name, dns, router, unnest(['network', 'subnet']) AS kind,
                 unnest([net_name, net_name || '_subnet']) AS res_name
          FROM network_requests WHERE NOT is_external AND problem IS NULL) AS wanted
    LEFT JOIN first_named_resources USING (model, kind, res_name)
), routers AS (
    SELECT model, res_name AS router, true AS known FROM current_resources WHERE kind = 'router'
    UNION
    SELECT model, 'provider-router', true FROM network_requests WHERE is_external AND problem IS NULL
), interfaces AS (
    SELECT *, (SELECT arg_min(resource_id, pos) FROM current_resources AS port
               WHERE port.model = named.model AND port.kind = 'port' AND detail = 'network:router_interface'
                 AND parent_id = id) AS port_id
    FROM named WHERE kind = 'network' AND router IS NOT NULL
)
SELECT model, net_name, kind AS item, res_name, CASE WHEN id IS NULL THEN 'create' ELSE 'reuse' END AS decision,
       id AS existing_id
FROM named
UNION ALL
SELECT model, net_name, 'dns', res_name, 'update', id FROM named WHERE kind = 'subnet' AND dns IS NOT NULL
UNION ALL
SELECT model, net_name, 'interface', router,
       CASE WHEN known IS NULL THEN 'fail' WHEN port_id IS NULL THEN 'create' ELSE 'reuse' END,
       CASE WHEN known THEN port_id END
FROM interfaces LEFT JOIN routers USING (model, router)
