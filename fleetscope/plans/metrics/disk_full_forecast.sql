-- uses: metric_points
SELECT target_id, count(*) AS points, max(ts) AS last_ts, regr_slope(reading, hours) AS percent_per_hour,
       regr_intercept(reading, hours) + percent_per_hour * max(hours) AS fitted_percent,
       greatest((100 - fitted_percent) / percent_per_hour, 0) AS hours_to_full
FROM (SELECT *, (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY target_id))) / 3600e6 AS hours
      FROM metric_points WHERE metric = 'disk_percent')
GROUP BY target_id
HAVING points >= 10 AND percent_per_hour > 0.1
