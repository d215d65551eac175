-- uses: eligible_nodes, mask_types
-- The policies that each project lacks.
FROM (
    SELECT DISTINCT project_name, database_name,
        project_name || if(is_mask, '_mask_', '_unmask_') || mask_type AS policy_name,
        mask_type, is_mask
    FROM (SELECT *, unnest([true, false]) AS is_mask FROM (
        SELECT *, unnest((SELECT list(mask_type) FROM mask_types)) AS mask_type FROM eligible_nodes
    ))
) NATURAL ANTI JOIN policy_registry
