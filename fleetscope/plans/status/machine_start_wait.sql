-- uses: polled_machines
WITH RECURSIVE awaited AS (
    SELECT model, machine, max(pos) FILTER (is_current) AS pos, list(ts) FILTER (agent_status = 'started') AS times
    FROM polled_machines GROUP BY model, machine HAVING bool_or(is_current)
), passed AS (
    SELECT model, pos, list_min(times) AS passed_at FROM awaited WHERE pos = 0
    UNION ALL
    SELECT next.model, next.pos, list_min(list_filter(times, lambda seen: seen >= passed_at))
    FROM passed JOIN awaited AS next ON next.model = passed.model AND next.pos = passed.pos + 1
)
SELECT model, machine, pos, list_min(times) AS first_started, passed_at FROM awaited JOIN passed USING (model, pos)
