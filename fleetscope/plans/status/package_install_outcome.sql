-- uses: model_answers
WITH tried AS (
    SELECT model, session_id, command, list(exit_code IS NOT DISTINCT FROM 0 ORDER BY ts, seq) AS results,
           list(ts ORDER BY ts, seq) AS times
    FROM (SELECT DISTINCT * FROM action_results)
    WHERE command IN ('pkg-init', 'pod-wait') AND session_id IS NOT NULL GROUP BY ALL
), stages AS (
    SELECT model, session_id, command,
           1 + CASE WHEN answer = 'true' THEN if(command = 'pkg-init', 30, 120)
               ELSE if(command = 'pkg-init', 5, 10) END AS allowed,
           CASE WHEN list_position(results, true) <= allowed THEN 'succeeded'
                WHEN len(results) >= allowed THEN 'exhausted' ELSE 'pending' END AS state,
           least(list_position(results, true), len(results), allowed)::INT AS attempts,
           CASE WHEN state <> 'pending' THEN times[attempts] END AS decided_at
    FROM tried LEFT JOIN (SELECT model, answer FROM model_answers WHERE input_key = 'FORCE_REINSTALL') USING (model)
)
SELECT model, session_id, if(init.state = 'succeeded', 'pod-wait', 'pkg-init') AS stage,
       coalesce(if(stage = 'pod-wait', pod.state, init.state), 'pending') AS outcome,
       coalesce(init.attempts, 0) AS init_attempts,
       if(stage = 'pod-wait', coalesce(pod.attempts, 0), 0) AS wait_attempts,
       if(stage = 'pod-wait', pod.decided_at, init.decided_at) AS decided_at
FROM (SELECT * FROM stages WHERE command = 'pkg-init') AS init
FULL JOIN (SELECT * FROM stages WHERE command = 'pod-wait') AS pod USING (model, session_id)
