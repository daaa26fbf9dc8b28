-- uses: metric_points
WITH distances AS (
    SELECT target_id, ts, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY target_id ORDER BY ts))) / 1e6 AS seconds,
           greatest(coalesce(floor((seconds + 15) / 30) - 1, 0), 0) AS misses
    FROM (SELECT DISTINCT target_id, ts FROM metric_samples)
)
SELECT target_id, model, job, count(ts) AS scrapes, count(*) FILTER (misses > 0) AS gaps,
       coalesce(sum(misses), 0)::BIGINT AS missed, floor(max(seconds))::BIGINT AS longest_seconds, up_share
FROM scrape_targets LEFT JOIN distances USING (target_id)
LEFT JOIN (SELECT target_id, avg((reading = 1)::INT) AS up_share FROM metric_points WHERE metric = 'up' GROUP BY ALL)
     USING (target_id)
GROUP BY target_id, model, job, up_share
