-- uses: model_parts, model_answers
SELECT *, (row_number() OVER (PARTITION BY model ORDER BY step_no, effect DESC, file_name))::INT AS apply_order
FROM (SELECT DISTINCT model, step_no, effect, file_name
      FROM (SELECT model, unnest(overlay_rules, recursive := true) FROM model_parts) AS rules
      JOIN deployments USING (model)
      LEFT JOIN model_answers USING (model, input_key)
      WHERE step_no IS NOT NULL AND file_name IS NOT NULL AND effect IN ('add', 'remove')
        AND (rules.cloud IS NULL OR rules.cloud = deployments.cloud)
            AND (rules.input_key IS NULL OR answer = input_value))
