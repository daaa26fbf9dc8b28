-- uses: latest_results
SELECT model, split_part(unit, '/', 1) AS app, count(*)::INT AS asked, count(*) FILTER (leads)::INT AS leader_count,
       coalesce(string_agg(unit, ',' ORDER BY unit) FILTER (leads), '') AS leaders
FROM (SELECT *, regexp_full_match(stdout, '[ \t\r\n]*True[ \t\r\n]*') AS leads FROM latest_results)
WHERE command = 'is-leader' AND unit IS NOT NULL
GROUP BY 1, 2
