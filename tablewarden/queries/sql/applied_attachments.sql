-- uses: eligible_nodes, parsed_attachments
-- The readable attachments on each project's tables.
SELECT project_name, database_name, schema_name, model_name, column_name,
    grantee_type, grantee, policy_name, priority
FROM parsed_attachments
JOIN (SELECT DISTINCT project_name, database_name, schema_name, model_name FROM eligible_nodes)
    USING (database_name, schema_name, model_name)
WHERE column_name IS NOT NULL
