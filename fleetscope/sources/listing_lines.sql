-- The header (line_no 1) and data lines of csv and table listings, cut into cells.
SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY place) AS line_no,
       CASE layout
           WHEN 'table' THEN list_transform(string_split(line, '|')[2:-2], lambda cell: trim(cell, ' '))
           ELSE list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                               lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END)
       END AS cells
FROM (SELECT seq, layout, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
      FROM (SELECT DISTINCT seq, layout, string_split_regex(body, '\r?\n') AS lines FROM listings))
WHERE (layout = 'csv' AND line <> '') OR (layout = 'table' AND line LIKE '|%')
