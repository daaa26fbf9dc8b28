-- One row per readable status document and app.
-- uses: readable_polls
SELECT seq, ts, model, is_current, app, content ->> '$.charm' AS charm, content,
       coalesce(len(json_keys(content, '$.units')), 0)::INT AS unit_count
FROM (SELECT seq, ts, model, is_current, unnest(json_keys(doc, '$.applications')) AS app,
             unnest(json_extract(doc, '$.applications.*')) AS content
      FROM readable_polls)
