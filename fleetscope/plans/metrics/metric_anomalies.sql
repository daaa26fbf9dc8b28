-- uses: metric_points
WITH centred AS (
    SELECT *, median(reading) OVER series AS baseline
    FROM metric_points WHERE metric IN ('cpu_percent', 'mem_percent')
    WINDOW series AS (PARTITION BY target_id, metric) QUALIFY count(*) OVER series >= 20
)
SELECT *, 0.6745 * (reading - baseline) / nullif(median(abs(reading - baseline)) OVER (PARTITION BY target_id, metric),
                                                 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
