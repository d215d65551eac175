-- uses: hook_gate, parsed_masking_state, typed_columns
-- The attachments to make after each build.
WITH listed AS (
    FROM (
        SELECT run_id, project_name, database_name, schema_name, model_name,
            unnest(masked_columns, max_depth := 2)
        FROM (SELECT DISTINCT * FROM model_runs)
        JOIN hook_gate USING (run_id)
        JOIN parsed_masking_state USING (project_name, database_name, schema_name, model_name)
        WHERE apply_masks AND is_current
    ) NATURAL JOIN typed_columns
    WHERE mask_type IS NOT NULL
), grantees AS (
    SELECT *, 'public' AS grantee_type, 'public' AS grantee FROM listed
    UNION ALL
    FROM (
        SELECT *, 'user' AS grantee_type, unnest(users_with_access) AS grantee FROM listed
        UNION ALL SELECT *, 'role', unnest(roles_with_access) FROM listed
    ) SEMI JOIN identities ON identity_type = grantee_type AND identity_name = grantee
)
SELECT run_id, column_name, grantee_type, grantee,
    project_name || if(grantee_type = 'public', '_mask_', '_unmask_') || mask_type AS policy_name,
    if(grantee_type = 'public', 0, 10) AS priority,
    format('ATTACH MASKING POLICY {} ON {}.{}("{}") TO {};',
        policy_name, schema_name, model_name, replace(column_name, '"', '""'),
        if(grantee_type = 'public', 'PUBLIC', format('{}"{}" PRIORITY 10',
            if(grantee_type = 'role', 'ROLE ', ''), replace(grantee, '"', '""')))) AS statement
FROM grantees
