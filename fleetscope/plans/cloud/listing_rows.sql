-- uses: listing_lines, readable_listings
WITH objects AS (
    SELECT seq, unnest(items) AS item, generate_subscripts(items, 1) AS entry_no
    FROM (SELECT seq, json_extract(json_body, '$[*]') AS items FROM readable_listings)
), cells AS (
    SELECT seq, entry_no, unnest(json_keys(item)) AS name, unnest(json_extract_string(item, '$.*')) AS cell FROM objects
    UNION ALL
    SELECT seq, data.line_no, unnest(header.cells), unnest(data.cells)
    FROM listing_lines AS data JOIN listing_lines AS header USING (seq)
    WHERE header.line_no = 1 AND data.line_no > 1
), entries AS (
    SELECT seq, entry_no,
           max(cell) FILTER (lower(name) = 'id') AS resource_id,
           max(cell) FILTER (lower(name) = 'name') AS res_name,
           max(cell) FILTER (lower(name) = 'parent_kind') AS parent_kind,
           max(cell) FILTER (lower(name) = 'parent_id') AS parent_id,
           max(cell) FILTER (lower(name) = 'detail') AS detail
    FROM cells WHERE cell <> '' GROUP BY ALL
)
SELECT seq, (row_number() OVER (PARTITION BY seq ORDER BY entry_no) - 1)::INT AS pos, model, kind, ts,
       resource_id, res_name, parent_kind, parent_id, detail
FROM entries JOIN readable_listings USING (seq)
WHERE resource_id IS NOT NULL
