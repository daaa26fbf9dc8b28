-- uses: network_requests, current_resources
WITH taken AS (
    SELECT DISTINCT model,
           CASE WHEN regexp_full_match(detail || '.', '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){4}')
                THEN list_reduce(string_split(detail, '.')::BIGINT[], lambda high, low: high * 256 + low) END AS address
    FROM current_resources WHERE kind = 'floating_ip'
), pools AS (
    SELECT request.model, net_name, range_start, range_end, count(address) AS used,
           coalesce(list(address) FILTER (address IS NOT NULL), []) AS addresses
    FROM network_requests AS request
    LEFT JOIN taken ON taken.model = request.model AND address BETWEEN range_start AND range_end
    WHERE problem IS NULL AND is_external AND floating_range IS NOT NULL
    GROUP BY ALL
)
SELECT model, net_name, range_end - range_start + 1 AS pool_size, used, pool_size - used AS unused,
       n // 16777216 || '.' || n // 65536 % 256 || '.' || n // 256 % 256 || '.' || n % 256 AS first_unused
FROM (SELECT *, list_filter(range(range_start, least(range_start + used, range_end) + 1),
                            lambda address: address NOT IN addresses)[1] AS n FROM pools)
