-- uses: readable_listings, current_resources
SELECT DISTINCT model, kind, resource_id, parent_kind, parent_id,
       EXISTS (SELECT 1 FROM readable_listings AS l
               WHERE l.model = child.model AND l.kind = child.parent_kind) AS parent_listed
FROM current_resources AS child
WHERE parent_kind IS NOT NULL AND parent_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM current_resources AS parent
    WHERE parent.model = child.model AND parent.kind = child.parent_kind AND parent.resource_id = child.parent_id)
