-- uses: readable_polls, polled_units
WITH matched AS (
    SELECT r.seq, r.model, unit, command, poll.seq AS status_seq, poll.ts AS status_ts
    FROM action_results AS r LEFT JOIN readable_polls AS poll ON poll.model = r.model AND poll.ts <= r.ts
    WHERE unit IS NOT NULL AND exit_code IS DISTINCT FROM 0
    QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY poll.ts DESC, poll.seq DESC) = 1
)
SELECT matched.* EXCLUDE (status_seq), workload_status, agent_status, machine
FROM matched LEFT JOIN polled_units AS u
  ON u.seq = status_seq AND u.unit = matched.unit AND u.app = split_part(matched.unit, '/', 1)
