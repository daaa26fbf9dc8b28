-- uses: readable_polls, polled_units, parsed_log_lines
WITH failing AS (
    SELECT DISTINCT seq, app FROM polled_units WHERE workload_status = 'error'
), incidents AS (
    SELECT seq, app, model, ts
    FROM (SELECT seq, model, ts, lag(seq) OVER (PARTITION BY model ORDER BY ts, seq) AS previous FROM readable_polls)
    JOIN failing USING (seq) ANTI JOIN (SELECT seq AS previous, app FROM failing) USING (previous, app)
)
SELECT i.*, count(*) FILTER (l.ts <= i.ts) AS lines_before, count(*) FILTER (l.ts > i.ts) AS lines_after,
       count(*) FILTER (contains(message, app)) AS app_mentions,
       last(message ORDER BY l.ts, l.seq) FILTER (l.ts <= i.ts) AS last_message
FROM incidents AS i LEFT JOIN parsed_log_lines AS l ON l.model = i.model
    AND abs(epoch_us(l.ts) - epoch_us(i.ts)) <= 300e6
GROUP BY i.seq, app, i.model, i.ts
