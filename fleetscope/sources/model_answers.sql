-- Each deployment's input specs with its answer to them.
-- uses: model_parts
SELECT model, spec.*, coalesce(answers[spec.input_key], spec.fallback) AS answer
FROM (SELECT model, part_no, unnest(input_specs) AS spec, generate_subscripts(input_specs, 1) AS place FROM model_parts)
JOIN deployments USING (model)
WHERE spec.input_key <> ''
QUALIFY row_number() OVER (PARTITION BY model, spec.input_key ORDER BY part_no, place) = 1
