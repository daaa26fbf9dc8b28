WITH deliveries AS (
    SELECT 'status_docs' AS feed, seq, ts FROM status_docs
    UNION ALL SELECT 'log_lines', seq, ts FROM log_lines
    UNION ALL SELECT 'metric_samples', seq, ts FROM metric_samples
)
SELECT feed, make_timestamp(epoch_us(ts))::DATE AS event_day, count(*) AS n_rows, count(DISTINCT seq) AS n_events,
       count(DISTINCT seq) FILTER (micros_behind > 120e6) AS late_events,
       max(micros_behind) // 1000000 AS max_lag_seconds
FROM (SELECT *, epoch_us(max(ts) OVER (PARTITION BY feed ORDER BY seq)) - epoch_us(ts) AS micros_behind FROM deliveries)
GROUP BY feed, event_day
