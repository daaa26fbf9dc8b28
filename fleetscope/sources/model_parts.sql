-- The catalog rows of each deployment's recipe and add-ons, numbered in that order.
SELECT named.model, named.part_no, recipes.*
FROM (SELECT model, unnest(names) AS name, generate_subscripts(names, 1) AS part_no
      FROM (SELECT model, list_concat([recipe], coalesce(addons, [])) AS names FROM deployments)) AS named
JOIN recipes ON recipes.recipe = named.name
