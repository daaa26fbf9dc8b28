-- uses: model_parts, model_answers
SELECT model, 'too_long' AS rule_name, input_key AS subject FROM model_answers WHERE length(answer) > max_len
UNION ALL
SELECT model, 'not_a_choice', input_key FROM model_answers
WHERE input_type = 'choice' AND answer IS NOT NULL AND NOT coalesce(list_contains(choices, answer), false)
UNION ALL
SELECT model, 'required', input_key FROM model_answers WHERE required AND coalesce(answer, '') = ''
UNION ALL
SELECT model, 'option_not_allowed', name
FROM (SELECT model, unnest(map_keys(app_options)) AS name FROM deployments
      EXCEPT SELECT model, unnest(allowed_options) FROM model_parts)
