-- uses: cleaned_lines
SELECT seq, ts, host, len(found)::INT AS hits, array_to_string(found, ',') AS matched
FROM (SELECT *, regexp_extract_all(text, '(?i)error|fail(ed|ure)?|timeout') AS found FROM cleaned_lines)
WHERE len(found) > 0 AND NOT regexp_matches(text, '(?i)ignored')
