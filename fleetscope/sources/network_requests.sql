-- The current network requests with their addresses as numbers and their problem, if any.
WITH newest AS (
    SELECT * REPLACE (nullif(network_type, '') AS network_type, nullif(gateway, '') AS gateway,
                      nullif(floating_range, '') AS floating_range, nullif(dns, '') AS dns,
                      nullif(router, '') AS router),
           string_split(cidr, '/') AS halves, string_split(floating_range, ':') AS ends
    FROM subnet_requests
    WHERE net_name <> ''
    QUALIFY row_number() OVER (PARTITION BY model, net_name ORDER BY ts DESC, seq DESC) = 1
), numbered AS (
    SELECT *,
           CASE WHEN len(halves) = 2 AND halves[2] IN list_transform(range(1, 31), lambda n: n::VARCHAR)
                THEN halves[2]::INT END AS prefix_length,
           list_transform([halves[1], gateway, ends[1], ends[2]], lambda text:
               CASE WHEN regexp_full_match(text || '.', '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){4}')
                    THEN list_reduce(string_split(text, '.')::BIGINT[], lambda high,
                                     low: high * 256 + low) END) AS numbers
    FROM newest
), blocks AS (
    SELECT *, 1::BIGINT << (32 - prefix_length) AS block_size, numbers[1] // block_size * block_size AS first_address,
           first_address + block_size - 1 AS last_address, numbers[3] AS range_start, numbers[4] AS range_end
    FROM numbered
)
SELECT *, CASE WHEN first_address IS NULL THEN 'bad_cidr'
               WHEN gateway IS NOT NULL AND NOT coalesce(numbers[2] BETWEEN first_address AND last_address, false)
                    THEN 'bad_gateway'
               WHEN floating_range IS NOT NULL AND NOT coalesce(
                    len(ends) = 2 AND range_start BETWEEN first_address AND range_end AND range_end <= last_address,
                    false)
                    THEN 'bad_range' END AS problem
FROM blocks
