-- uses: status_machines
SELECT grouping(cloud, region, arch)::INT AS left_out, cloud, region, arch, count(*) AS machines,
       count(DISTINCT model) AS models, sum(coalesce(cores, 0))::BIGINT AS cores,
       sum(coalesce(mem_mb, 0))::BIGINT AS mem_mb
FROM status_machines LEFT JOIN deployments USING (model)
WHERE agent_status = 'started'
GROUP BY CUBE (cloud, region, arch)
HAVING count(*) > 0
