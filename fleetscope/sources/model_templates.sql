-- Each deployment's templates.
-- uses: model_parts
SELECT model, template.*
FROM (SELECT model, part_no, unnest(templates) AS template, generate_subscripts(templates, 1) AS place FROM model_parts)
WHERE template.file_name <> ''
QUALIFY row_number() OVER (PARTITION BY model, template.file_name ORDER BY part_no, place) = 1
