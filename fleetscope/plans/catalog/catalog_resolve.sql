WITH ways AS (
    SELECT recipe AS term, recipe, 1 AS way, 0 AS place, []::VARCHAR[] AS addons FROM recipes WHERE parent IS NULL
    UNION ALL
    SELECT alias.term, recipe, 2, place, list_filter(coalesce(alias.addons, []), lambda addon: addon IS NOT NULL)
    FROM (SELECT recipe, unnest(aliases) AS alias, generate_subscripts(aliases, 1) AS place FROM recipes
          WHERE parent IS NULL)
    UNION ALL
    SELECT keyword, recipe, 3, 0, [] FROM recipes WHERE parent IS NULL
), matches AS (
    SELECT model, cloud, ways.* FROM deployments JOIN ways USING (term)
    QUALIFY way = min(way) OVER (PARTITION BY model)
        AND row_number() OVER (PARTITION BY model, ways.recipe ORDER BY way, place) = 1
)
SELECT model, recipe, ['recipe', 'alias', 'keyword'][way] AS matched_by,
       coalesce(array_to_string(addons, ','), '') AS addons,
       NOT EXISTS (SELECT 1 FROM recipes AS part
                   WHERE (part.recipe = matches.recipe OR list_contains(matches.addons, part.recipe))
                     AND list_count(clouds) > 0 AND NOT coalesce(list_contains(clouds, cloud), false)) AS cloud_allowed
FROM matches
UNION ALL
SELECT model, '', 'none', '', NULL FROM deployments ANTI JOIN matches USING (model)
