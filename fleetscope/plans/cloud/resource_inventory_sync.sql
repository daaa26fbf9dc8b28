-- uses: readable_listings, listing_rows
SELECT model, kind, resource_id, res_name, detail, min(ts) OVER (PARTITION BY model, kind, resource_id) AS first_seen,
       ts AS last_seen, deleted_at
FROM listing_rows
JOIN (SELECT seq, lead(ts) OVER (PARTITION BY model, kind ORDER BY ts, seq) AS deleted_at FROM readable_listings)
    USING (seq)
QUALIFY row_number() OVER (PARTITION BY model, kind, resource_id ORDER BY ts DESC, seq DESC, pos) = 1
