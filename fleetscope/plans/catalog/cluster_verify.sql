-- uses: state_store_upsert, polled_units
SELECT model, CASE WHEN client_ok AND address_ok AND info_ok THEN 'pass' ELSE 'fail' END AS verdict,
       client_ok, address_ok, info_ok, CASE WHEN address_ok THEN public_address || ':6443' END AS endpoint,
       CASE WHEN NOT client_ok THEN 'client' WHEN NOT address_ok THEN 'address'
            WHEN NOT info_ok THEN 'info' END AS failed_check
FROM (SELECT d.model, public_address, coalesce(state_value <> '', false) AS client_ok,
             coalesce(public_address <> '', false) AS address_ok, coalesce(exit_code = 0, false) AS info_ok
      FROM deployments AS d JOIN recipes USING (recipe)
      LEFT JOIN state_store_upsert AS path
             ON path.model = d.model AND path.state_key = 'deploy.' || d.recipe || '.client.path'
      LEFT JOIN (SELECT * FROM polled_units WHERE is_current AND app = 'control' AND pos = 0) AS control
             ON control.model = d.model
      LEFT JOIN (SELECT * FROM action_results WHERE command = 'cluster-info'
                 QUALIFY row_number() OVER (PARTITION BY model ORDER BY ts DESC, seq DESC) = 1) AS info
             ON info.model = d.model
      WHERE keyword = 'containers')
