-- uses: readable_polls, polled_units
WITH polls AS (
    SELECT model, ts, seq, lag(seq) OVER (PARTITION BY model ORDER BY ts, seq) AS previous_seq FROM readable_polls
), failing AS (
    SELECT DISTINCT seq AS poll, app FROM polled_units WHERE workload_status = 'error'
), happenings (model, ts, kind_no, event_kind, seq, subject, detail) AS (
    SELECT model, created_at, 1, 'created', NULL::BIGINT, recipe, cloud FROM deployments
    UNION SELECT model, ts, 2, 'step_result', seq, state_key, state_value FROM kv_log
          WHERE op = 'set' AND ends_with(state_key, '.result')
    UNION SELECT model, ts, 3, 'command_failed', seq, command, unit FROM action_results
          WHERE exit_code IS DISTINCT FROM 0
    UNION (SELECT model, ts, 4, 'error_began', seq, app, NULL FROM polls JOIN failing ON poll = seq
           EXCEPT SELECT model, ts, 4, 'error_began', seq, app, NULL FROM polls JOIN failing ON poll = previous_seq)
    UNION (SELECT model, ts, 5, 'error_ended', seq, app, NULL FROM polls JOIN failing ON poll = previous_seq
           EXCEPT SELECT model, ts, 5, 'error_ended', seq, app, NULL FROM polls JOIN failing ON poll = seq)
)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY ts, kind_no, seq, subject) AS event_no,
       ts, event_kind, seq, subject, detail
FROM happenings
