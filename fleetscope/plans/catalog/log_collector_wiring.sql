-- uses: polled_apps, status_units, latest_results, model_templates
SELECT *, ship_to IS NOT NULL AND cluster_name IS NOT NULL AND proxy_template IS NOT NULL
           AND proxy_address IS NOT NULL AS wired
FROM (SELECT model, ingress.reply || ':5044' AS ship_to, nullif(replace(cluster.reply, '"', ''), '') AS cluster_name,
             base64(encode(body)) AS proxy_template, public_address AS proxy_address
      FROM deployments JOIN (SELECT model FROM polled_apps WHERE is_current AND app = 'logview') USING (model)
      LEFT JOIN (SELECT * FROM latest_results WHERE unit = 'logview/0' AND command = 'ingress-address') AS ingress
          USING (model)
      LEFT JOIN (SELECT * FROM latest_results WHERE unit = 'searchdb/0' AND command = 'cluster-name') AS cluster
          USING (model)
      LEFT JOIN (SELECT * FROM model_templates WHERE file_name = 'proxy.conf') USING (model)
      LEFT JOIN (SELECT * FROM status_units WHERE app = 'webfront' AND pos = 0) USING (model))
