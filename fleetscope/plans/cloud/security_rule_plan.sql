-- uses: current_resources
SELECT model, group_id, protocol, group_name, 'ingress' AS direction, port AS port_min, port AS port_max,
       CASE WHEN EXISTS (SELECT 1 FROM current_resources AS rule
                         WHERE rule.model = wanted.model AND kind = 'security_rule' AND parent_id = group_id
                             AND detail = shown)
            THEN 'reuse' ELSE 'create' END AS decision
FROM (SELECT *, unnest(['icmp', 'tcp']) AS protocol, unnest([NULL, 22]) AS port,
             unnest(['ingress icmp', 'ingress tcp 22-22']) AS shown
      FROM (SELECT model, resource_id AS group_id, first(res_name ORDER BY pos) AS group_name
            FROM current_resources WHERE kind = 'security_group' GROUP BY ALL)) AS wanted
