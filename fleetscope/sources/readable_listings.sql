-- Every readable listing once; is_current marks the latest of each model and kind.
-- uses: listing_lines
SELECT *, row_number() OVER (PARTITION BY model, kind ORDER BY ts DESC, seq DESC) = 1 AS is_current
FROM (SELECT DISTINCT seq, ts, model, kind, CASE WHEN layout = 'json' AND json_valid(body) THEN body END AS json_body
      FROM listings)
WHERE json_type(json_body) = 'ARRAY'
   OR seq IN (SELECT seq FROM listing_lines WHERE line_no = 1 AND 'id' IN list_transform(cells, lambda c: lower(c)))
