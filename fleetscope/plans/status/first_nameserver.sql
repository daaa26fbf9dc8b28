-- uses: latest_results
SELECT model, unit, regexp_extract(line, '^nameserver[ \t]+([^ \t\r\n]*)', 1) AS nameserver, line_no::INT AS line_no
FROM (SELECT model, unit, unnest(string_split(stdout, chr(10))) AS line,
             generate_subscripts(string_split(stdout, chr(10)), 1) AS line_no
      FROM latest_results WHERE command = 'resolver-config' AND unit IS NOT NULL)
WHERE regexp_matches(line, '^nameserver[ \t]')
QUALIFY row_number() OVER (PARTITION BY model, unit ORDER BY line_no) = 1
