-- The latest result of each model, unit and command; reply is its first line, null if empty.
SELECT *, nullif(string_split_regex(stdout, '\r?\n')[1], '') AS reply
FROM action_results
QUALIFY row_number() OVER (PARTITION BY model, unit, command ORDER BY ts DESC, seq DESC) = 1
