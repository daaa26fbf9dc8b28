SELECT DISTINCT model, session_id, command
FROM action_results
WHERE command IN ('pkg-init', 'pod-wait') AND exit_code = 0 AND session_id IS NOT NULL
