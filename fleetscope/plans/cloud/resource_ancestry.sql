-- uses: current_resources
WITH RECURSIVE nodes AS (
    SELECT * FROM current_resources QUALIFY row_number() OVER (PARTITION BY model, kind, resource_id ORDER BY pos) = 1
), climb AS (
    SELECT model, kind, resource_id, kind AS at_kind, resource_id AS at_id, parent_kind, parent_id,
           [[kind, resource_id]] AS path, false AS looped
    FROM nodes
    UNION ALL
    SELECT climb.model, climb.kind, climb.resource_id, up.kind, up.resource_id, up.parent_kind, up.parent_id,
           list_append(path, [up.kind, up.resource_id]), list_contains(path, [up.kind, up.resource_id])
    FROM climb JOIN nodes AS up
      ON up.model = climb.model AND up.kind = climb.parent_kind AND up.resource_id = climb.parent_id
    WHERE NOT looped
)
SELECT model, kind, resource_id,
       CASE WHEN looped THEN 'cyclic' WHEN parent_kind IS NULL OR parent_id IS NULL THEN 'rooted'
           ELSE 'orphaned' END AS lineage,
       CASE WHEN NOT looped THEN at_kind END AS top_kind, CASE WHEN NOT looped THEN at_id END AS top_id,
       CASE WHEN NOT looped THEN len(path) - 1 END::INT AS depth
FROM climb
QUALIFY row_number() OVER (PARTITION BY model, kind, resource_id ORDER BY len(path) DESC) = 1
