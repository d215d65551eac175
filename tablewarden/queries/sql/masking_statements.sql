-- uses: attachment_diff, typed_columns
-- The detaches and attaches, for valid and invalid projects alike.
SELECT d.* EXCLUDE (policy_name, action), action AS phase,
    '"' || replace(d.column_name, '"', '""') || '"' AS quoted_column,
    '"' || replace(grantee, '"', '""') || '"' AS who,
    coalesce(policy_name,
        project_name || if(grantee_type = 'public', '_mask_', '_unmask_') || mask_type) AS policy,
    CASE action WHEN 'detach' THEN format('detach masking policy {} on {}.{} ({}) from {};',
        policy, d.schema_name, d.model_name, quoted_column,
        CASE WHEN grantee = 'public' THEN 'public' WHEN grantee_type = 'role' THEN 'role ' || who
            ELSE who END)
    ELSE format('ATTACH MASKING POLICY {} ON {}.{}({}) TO {};',
        policy, d.schema_name, d.model_name, quoted_column,
        CASE grantee_type WHEN 'public' THEN 'PUBLIC'
            WHEN 'role' THEN 'ROLE ' || who || ' PRIORITY 10' ELSE who || ' PRIORITY 10' END)
    END AS statement
FROM attachment_diff d NATURAL LEFT JOIN typed_columns
WHERE action = 'detach' OR mask_type IS NOT NULL
