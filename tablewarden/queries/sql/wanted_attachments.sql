-- uses: masked_nodes, catalog_objects
-- A public mask per listed column, and an exemption per listed user and role.
WITH listed AS (
    SELECT project_name, database_name, schema_name, model_name,
        unnest(masked_columns, max_depth := 2)
    FROM masked_nodes
    SEMI JOIN catalog_objects USING (database_name, schema_name, model_name, object_kind)
)
SELECT * EXCLUDE (users_with_access, roles_with_access) FROM (
    SELECT *, 'public' AS grantee_type, 'public' AS grantee FROM listed
    UNION ALL SELECT *, 'user', unnest(users_with_access) FROM listed
    UNION ALL SELECT *, 'role', unnest(roles_with_access) FROM listed
)
WHERE grantee IS NOT NULL
