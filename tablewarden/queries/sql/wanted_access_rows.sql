-- uses: wanted_statements
-- The wanted access state.
SELECT project_name, unique_id, database_name, schema_name, model_name, materialization,
    identity_type, identity_name,
    coalesce(array_to_string(grants, chr(10)), '') AS grants,
    coalesce(array_to_string(revokes, chr(10)), '') AS revokes
FROM wanted_statements
