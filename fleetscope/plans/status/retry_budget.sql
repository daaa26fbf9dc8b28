WITH tasks AS (
    SELECT command, list_position(list(exit_code ORDER BY ts, seq), 0)::BIGINT - 1 AS retries
    FROM (SELECT DISTINCT * FROM action_results)
    WHERE command IN ('pkg-init', 'pod-wait') AND session_id IS NOT NULL
    GROUP BY model, session_id, command
)
SELECT command, retries, count(*) AS sessions,
       (SELECT avg(coalesce(other.retries <= tasks.retries, false)::INT) FROM tasks AS other
        WHERE other.command = tasks.command) AS success_share
FROM tasks
WHERE retries IS NOT NULL
GROUP BY command, retries
