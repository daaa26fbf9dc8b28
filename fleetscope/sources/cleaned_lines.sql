-- Every log line once, without colour codes.
SELECT DISTINCT seq, ts, host, origin, regexp_replace(line, '\x1b\[[0-9;]*m', '', 'g') AS text FROM log_lines
