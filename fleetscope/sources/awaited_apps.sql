-- The required apps of each deployment's recipe, numbered from 0.
SELECT model, (generate_subscripts(apps, 1) - 1)::INT AS pos, unnest(apps) AS app
FROM (SELECT model, list_filter(required_apps, lambda app: app IS NOT NULL) AS apps
      FROM deployments JOIN recipes USING (recipe))
