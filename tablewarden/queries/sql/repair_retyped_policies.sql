-- uses: parsed_attachments, retyped_column_policies, policy_definitions
-- For each attachment made for a column's former type: its new policy, its detach and its attach.
WITH stale AS (
    SELECT *, left(policy_name, -length(policy_type)) AS stem, stem || mask_type AS new_policy,
        left(stem, if(ends_with(stem, '_unmask_'), -8, -6)) AS project_name,
        '"' || replace(column_name, '"', '""') || '"' AS quoted_column,
        '"' || replace(grantee, '"', '""') || '"' AS who
    FROM parsed_attachments NATURAL JOIN retyped_column_policies
    WHERE mask_type IS NOT NULL AND (grantee_type = 'public' OR [grantee_type, grantee] IN (
        SELECT [identity_type, identity_name] FROM identities WHERE identity_type IN ('user', 'role')))
), statements AS (
    SELECT project_name, database_name, 1 AS step, 'create' AS phase,
        'CREATE MASKING POLICY ' || new_policy || definition AS statement
    FROM stale JOIN policy_definitions ON new_policy = project_name || ending
    WHERE [database_name, new_policy] NOT IN (SELECT [database_name, policy_name] FROM policy_registry)
    UNION
    SELECT project_name, database_name, 2, 'detach',
        format('detach masking policy {} on {}.{} ({}) from {};',
            policy_name, schema_name, table_name, quoted_column,
            CASE WHEN grantee = 'public' THEN 'public' WHEN grantee_type = 'role' THEN 'role ' || who
                ELSE who END)
    FROM stale
    UNION
    SELECT project_name, database_name, 3, 'attach',
        format('ATTACH MASKING POLICY {} ON {}.{}({}) TO {}{};',
            new_policy, schema_name, table_name, quoted_column,
            CASE grantee_type WHEN 'public' THEN 'PUBLIC' WHEN 'role' THEN 'ROLE ' || who ELSE who END,
            if(grantee_type = 'public' AND priority = 0, '', ' PRIORITY ' || priority))
    FROM stale
    QUALIFY priority = max(priority) OVER (PARTITION BY
        database_name, schema_name, table_name, column_name, grantee_type, grantee, new_policy)
)
SELECT project_name, database_name,
    row_number() OVER (PARTITION BY project_name, database_name ORDER BY step, statement) AS seq,
    phase, statement
FROM statements
