-- uses: polled_units
WITH marked AS (
    SELECT *, row_number() OVER history = 1 OR workload_status IS DISTINCT
    FROM lag(workload_status) OVER history AS starts
    FROM polled_units WINDOW history AS (PARTITION BY model, app, unit ORDER BY ts, seq)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY model, app, unit ORDER BY ts, seq))::INT AS run_no FROM marked
)
SELECT model, app, unit, run_no, workload_status, min(ts) AS first_ts, max(ts) AS last_ts,
       lead(min(ts)) OVER (PARTITION BY model, app, unit ORDER BY run_no) AS next_ts, count(*) AS observations
FROM numbered
GROUP BY model, app, unit, run_no, workload_status
