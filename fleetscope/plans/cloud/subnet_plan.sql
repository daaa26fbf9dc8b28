-- uses: network_requests
WITH dotted AS (
    SELECT *, list_transform([first_address, first_address + 1, first_address + 2, last_address - 1],
                             lambda n: concat_ws('.', n // 16777216, n // 65536 % 256, n // 256 % 256,
                                                 n % 256)) AS texts
    FROM network_requests WHERE problem IS NULL
)
SELECT model, net_name, problem, net_name || '_subnet' AS subnet_name, texts[1] || '/' || prefix_length AS block,
       coalesce(gateway, texts[2]) AS gateway,
       CASE WHEN floating_range IS NULL THEN texts[3] ELSE ends[1] END AS pool_start,
       CASE WHEN floating_range IS NULL THEN texts[4] ELSE ends[2] END AS pool_end,
       NOT is_external AND dhcp IS NOT FALSE AS dhcp,
       CASE WHEN NOT is_external THEN dns END AS dns_servers,
       NOT is_external AND is_shared IS TRUE AS is_shared,
       coalesce(network_type, 'gre') AS network_type,
       CASE WHEN network_type = 'vxlan' THEN CASE WHEN is_external THEN 1234 ELSE 1233 END
            WHEN NOT is_external THEN 5 WHEN network_type = 'flat' THEN NULL ELSE 2 END AS segment_id,
       CASE WHEN network_type = 'vlan' OR (is_external AND network_type = 'flat')
           THEN 'physnet1' END AS physical_network
FROM dotted
UNION ALL BY NAME
SELECT model, net_name, problem FROM network_requests WHERE problem IS NOT NULL
