-- uses: network_requests
SELECT model, a.net_name AS net_a, b.net_name AS net_b,
       CASE WHEN a.block_size = b.block_size THEN 'same' WHEN a.block_size > b.block_size THEN 'a_holds_b'
            ELSE 'b_holds_a' END AS overlap,
       least(a.block_size, b.block_size) AS shared_addresses
FROM network_requests AS a JOIN network_requests AS b USING (model)
WHERE a.problem IS NULL AND b.problem IS NULL AND a.net_name < b.net_name
  AND a.first_address <= b.last_address AND b.first_address <= a.last_address
