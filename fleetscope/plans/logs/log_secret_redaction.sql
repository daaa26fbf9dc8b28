-- uses: cleaned_lines, model_answers
WITH pieces AS (
    SELECT seq, ts, host, unnest(cut) AS piece, generate_subscripts(cut, 1) AS place
    FROM (SELECT *, regexp_extract_all(text, '(?s)[^ \t\r\n=,''"]+|.') AS cut FROM cleaned_lines)
), secrets AS (
    SELECT DISTINCT answer AS piece, '***' AS mask FROM model_answers
    WHERE input_type = 'password' AND regexp_full_match(answer, '[^ \t\r\n=,''"]+')
)
SELECT seq, ts, host, count(mask)::INT AS leaks, string_agg(coalesce(mask, piece), '' ORDER BY place) AS masked_line
FROM pieces LEFT JOIN secrets USING (piece)
GROUP BY seq, ts, host
HAVING count(mask) > 0
