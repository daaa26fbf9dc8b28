-- uses: metric_points
WITH marked AS (
    SELECT *, coalesce(lag(reading) OVER series > 90 AND epoch_us(ts) - epoch_us(lag(ts) OVER series) <= 120e6,
                       false) AS goes_on
    FROM metric_points WHERE metric = 'cpu_percent' WINDOW series AS (PARTITION BY target_id ORDER BY ts)
)
SELECT target_id, started_at, min(ts) FILTER (epoch_us(ts) - epoch_us(started_at) >= 300e6) AS fired_at,
       max(ts) AS last_high_at, count(*)::INT AS points, max(reading) AS peak
FROM (SELECT *, max(if(goes_on, NULL, ts)) OVER (PARTITION BY target_id ORDER BY ts) AS started_at FROM marked)
WHERE reading > 90
GROUP BY target_id, started_at
HAVING fired_at IS NOT NULL
