-- uses: cleaned_lines
SELECT seq, ts, make_timestamp(epoch_us(ts))::DATE AS log_day, host, origin,
       CASE WHEN tag.level <> '' THEN tag.level WHEN starts_with(text, '[info] ') THEN 'INFO'
            WHEN starts_with(text, '[test] ') THEN 'TEST' ELSE 'OTHER' END AS level,
       nullif(tag.recipe, '') AS recipe, nullif(tag.controller, '') AS controller, nullif(tag.model, '') AS model,
       CASE WHEN tag.level <> '' THEN tag.message WHEN level = 'OTHER' THEN text ELSE text[8:] END AS message,
       level <> 'OTHER' AS parsed
FROM (SELECT *, regexp_extract(text,
           '(?s)^deploy/([^ \t\r\n:()]+): \[(DEBUG|INFO)\] \(([^ \t\r\n:()]+):([^ \t\r\n:()]+)\) (.*)$',
                               ['recipe', 'level', 'controller', 'model', 'message']) AS tag
      FROM cleaned_lines)
