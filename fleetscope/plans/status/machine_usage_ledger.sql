-- uses: readable_polls, polled_machines, polled_units
WITH spans AS (
    SELECT seq, floor(epoch(ts))::BIGINT AS since, lead(since) OVER (PARTITION BY model ORDER BY ts, seq) AS until
    FROM readable_polls
), days AS (
    SELECT seq, day, least(until, (day + 1) * 86400) - greatest(since, day * 86400) AS seconds
    FROM (SELECT *, unnest(generate_series(floor(since / 86400)::BIGINT, floor(until / 86400)::BIGINT)) AS day
          FROM spans)
), started AS (
    SELECT seq, model, machine, regexp_extract_all(' ' || hardware, ' cores=([^ ]*)', 1)[-1] AS cores,
           regexp_extract_all(' ' || hardware, ' mem=([^ ]*)', 1)[-1] AS mem
    FROM polled_machines WHERE agent_status = 'started'
), shares AS (
    SELECT model, app, day, cores, mem, seconds / 3600 / count(*) OVER (PARTITION BY seq, day, machine) AS hours
    FROM started JOIN days USING (seq)
    LEFT JOIN (SELECT seq, app, string_split(machine, '/')[1] AS machine FROM polled_units) USING (seq, machine)
    WHERE seconds > 0
)
SELECT model, app, DATE '1970-01-01' + day::INT AS usage_day, sum(hours) AS machine_hours,
       sum(hours * CASE WHEN regexp_full_match(cores, '[0-9]{1,9}') THEN cores::INT ELSE 0 END) AS core_hours,
       sum(hours * CASE WHEN regexp_full_match(mem, '[0-9]{1,9}(\.[0-9]+)?[MGT]?') THEN floor(
           rtrim(mem, 'MGT')::DECIMAL(30, 21) * CASE mem[-1] WHEN 'G' THEN 1024 WHEN 'T' THEN 1048576 ELSE 1 END
       )::BIGINT ELSE 0 END) AS mem_mb_hours
FROM shares GROUP BY ALL
