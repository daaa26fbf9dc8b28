-- The ingress, or else private, address of each model's load balancer.
-- uses: latest_results
SELECT model, coalesce(max(reply) FILTER (command = 'ingress-address'),
                       max(reply) FILTER (command = 'private-address')) AS endpoint
FROM latest_results
WHERE unit = 'balancer/0'
GROUP BY model
