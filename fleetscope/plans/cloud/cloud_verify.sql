-- uses: readable_listings, first_named_resources
SELECT model, CASE WHEN count(id) = count(*) THEN 'pass' ELSE 'fail' END AS verdict, count(*)::INT AS checks,
       count(id)::INT AS passed, count(*) FILTER (is_current IS NULL)::INT AS unlisted,
       first(kind ORDER BY place) FILTER (id IS NULL) AS failed_kind,
       first(res_name ORDER BY place) FILTER (id IS NULL) AS failed_name
FROM (SELECT model, unnest(wanted, recursive := true), generate_subscripts(wanted, 1) AS place
      FROM deployments JOIN recipes USING (recipe))
LEFT JOIN first_named_resources USING (model, kind, res_name)
LEFT JOIN (SELECT model, kind, is_current FROM readable_listings WHERE is_current) USING (model, kind)
WHERE kind IS NOT NULL AND res_name IS NOT NULL
GROUP BY model
