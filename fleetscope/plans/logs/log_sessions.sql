-- uses: parsed_log_lines
WITH marked AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY controller, model ORDER BY ts, seq)) > 300e6,
                       true) AS starts
    FROM parsed_log_lines WHERE model IS NOT NULL
)
SELECT controller, model, session_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_lines,
       count(DISTINCT host)::INT AS hosts, last(message ORDER BY ts, seq) AS last_message
FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY controller, model ORDER BY ts, seq))::INT AS session_no
      FROM marked)
GROUP BY controller, model, session_no
