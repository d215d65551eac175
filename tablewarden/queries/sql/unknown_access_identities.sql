-- uses: eligible_nodes
-- The identities that a project's rules name but the warehouse lacks.
SELECT project_name, count(*) AS unknown_count, string_agg(label, ', ' ORDER BY label) AS labels
FROM (
    SELECT DISTINCT project_name, identity_type || ':' || identity_name AS label
    FROM access_rules
    SEMI JOIN eligible_nodes USING (project_name, database_name)
    ANTI JOIN identities USING (identity_type, identity_name)
)
GROUP BY ALL
