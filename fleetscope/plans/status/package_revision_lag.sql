-- uses: polled_apps
WITH revisions AS (
    SELECT regexp_replace(charm, '-[0-9]{1,9}$', '') AS package,
           coalesce(try_cast(regexp_extract(charm, '-([0-9]{1,9})$', 1) AS INT), -1) AS revision,
           count(*) AS apps, count(DISTINCT model) AS models, sum(unit_count)::BIGINT AS units
    FROM polled_apps WHERE is_current AND charm IS NOT NULL GROUP BY ALL
)
SELECT *, max(revision) OVER (PARTITION BY package) AS newest_revision,
       CASE WHEN revision >= 0 THEN (SELECT count(*) FROM revisions AS other
                                     WHERE other.package = revisions.package AND other.revision > revisions.revision)
       END::INT AS newer_in_use
FROM revisions
