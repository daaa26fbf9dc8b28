-- uses: state_store_upsert
SELECT d.model, path.state_value AS client_path,
       CASE native.state_value WHEN 'true' THEN 'enabled' WHEN 'false' THEN 'failed'
           ELSE 'unavailable' END AS integration,
       CASE WHEN exit_code = 0 THEN regexp_replace(stdout, '\x1b\[[0-9;]*m', '', 'g') END AS cluster_info
FROM deployments AS d JOIN recipes USING (recipe)
LEFT JOIN state_store_upsert AS path ON path.model = d.model
    AND path.state_key = 'deploy.' || d.recipe || '.client.path'
LEFT JOIN state_store_upsert AS native
       ON native.model = d.model AND native.state_key = 'deploy.' || d.recipe || '.04_go-native.native-enabled'
LEFT JOIN (SELECT * FROM action_results WHERE command = 'cluster-info'
           QUALIFY row_number() OVER (PARTITION BY model ORDER BY ts DESC, seq DESC) = 1) AS info
               ON info.model = d.model
WHERE keyword = 'containers'
