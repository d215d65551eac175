-- uses: parsed_access_state
-- The grants to run after each build.
SELECT run_id, project_name, schema_name, model_name, identity_type, identity_name,
    unnest(grants) AS statement
FROM (SELECT DISTINCT * FROM model_runs WHERE materialization <> 'ephemeral')
JOIN parsed_access_state USING (project_name, database_name, schema_name, model_name)
JOIN identities USING (identity_type, identity_name)
WHERE is_current
