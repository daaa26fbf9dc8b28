-- uses: readable_polls, parsed_log_lines
WITH heard AS (
    SELECT model, 'logs' AS feed, max(ts) AS last_heard_at FROM parsed_log_lines GROUP BY model
    UNION ALL
    SELECT model, 'metrics', max(ts) FROM metric_samples GROUP BY model
)
SELECT model, polled_at, feed, last_heard_at
FROM (SELECT model, ts AS polled_at, unnest(['logs', 'metrics']) AS feed FROM readable_polls WHERE is_current)
LEFT JOIN heard USING (model, feed)
WHERE coalesce(epoch_us(polled_at) - epoch_us(last_heard_at) > 3600e6, true)
