-- uses: readable_polls, polled_units
WITH spans AS (
    SELECT seq, epoch_us(ts) // 1000000 AS since, lead(since) OVER (PARTITION BY model ORDER BY ts, seq) AS until
    FROM readable_polls
), days AS (
    SELECT seq, day, least(until, (day + 1) * 86400) - greatest(since, day * 86400) AS seconds
    FROM (SELECT *, unnest(range(since // 86400, until // 86400 + 1)) AS day FROM spans)
)
SELECT model, app, DATE '1970-01-01' + day::INT AS status_day, sum(seconds)::BIGINT AS observed_seconds,
       sum(seconds * active::INT)::BIGINT AS active_seconds, active_seconds / observed_seconds AS availability
FROM (SELECT seq, model, app, bool_and(workload_status IS NOT DISTINCT FROM 'active') AS active
      FROM polled_units GROUP BY ALL)
JOIN days USING (seq)
WHERE seconds > 0
GROUP BY model, app, day
