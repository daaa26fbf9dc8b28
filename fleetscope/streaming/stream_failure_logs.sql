-- uses: parsed_log_lines
SELECT f.seq, f.model, command, count(*) AS n_lines, last(l.seq ORDER BY l.ts, l.seq) AS last_line_seq,
       last(message ORDER BY l.ts, l.seq) AS last_message
FROM (SELECT DISTINCT * FROM action_results WHERE exit_code IS DISTINCT FROM 0) AS f
JOIN parsed_log_lines AS l ON l.model = f.model AND epoch_us(f.ts) - epoch_us(l.ts) BETWEEN 0 AND 120e6
GROUP BY ALL
