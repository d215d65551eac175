-- uses: parsed_access_state, project_preflight, effective_access
-- Schema usage without any table in the schema.
SELECT database_name, schema_name, identity_type, identity_name,
    max(created_timestamp) AS last_granted, count(DISTINCT model_name) AS former_tables
FROM (SELECT *, unnest(grants) AS statement FROM parsed_access_state)
SEMI JOIN (SELECT project_name FROM project_preflight WHERE status = 'ok') USING (project_name)
SEMI JOIN identities USING (identity_type, identity_name)
ANTI JOIN effective_access USING (database_name, schema_name, identity_type, identity_name)
WHERE starts_with(statement, 'GRANT USAGE ')
GROUP BY ALL
