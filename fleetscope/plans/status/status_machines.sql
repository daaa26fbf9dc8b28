-- uses: polled_machines
WITH items AS (
    SELECT model, machine, split_part(item, '=', 1) AS name, item[strpos(item, '=') + 1:] AS text, item,
           CASE WHEN regexp_full_match(text, '[0-9]{1,9}(\.[0-9]+)?[MGT]?') THEN floor(
               rtrim(text, 'MGT')::DECIMAL(30, 21) * CASE text[-1] WHEN 'G' THEN 1024 WHEN 'T' THEN 1048576 ELSE 1 END
           )::BIGINT END AS megabytes
    FROM (SELECT model, machine, unnest(string_split(hardware, ' ')) AS item,
                 generate_subscripts(string_split(hardware, ' '), 1) AS place
          FROM polled_machines WHERE is_current)
    WHERE contains(item, '=')
    QUALIFY row_number() OVER (PARTITION BY model, machine, name ORDER BY place DESC) = 1
)
SELECT model, machine, agent_status, string_agg(item, ' ' ORDER BY name) AS hardware,
       max(text) FILTER (name = 'arch') AS arch,
       (max(text) FILTER (name = 'cores' AND regexp_full_match(text, '[0-9]{1,9}')))::INT AS cores,
       max(megabytes) FILTER (name = 'mem') AS mem_mb, max(megabytes) FILTER (name = 'root-disk') AS disk_mb,
       max(text) FILTER (name = 'availability-zone' AND text <> '') AS zone
FROM polled_machines LEFT JOIN items USING (model, machine)
WHERE is_current
GROUP BY model, machine, agent_status
