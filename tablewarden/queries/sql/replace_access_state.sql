-- uses: parsed_access_state, wanted_access_rows, access_errors
-- The access state after a run at the start of July 2025.
SELECT project_name, database_name, schema_name, model_name, materialization,
    identity_type, identity_name,
    coalesce(array_to_string(list_sort(grants), chr(10)), '') AS grants,
    coalesce(array_to_string(list_sort(revokes), chr(10)), '') AS revokes, created_timestamp
FROM parsed_access_state
WHERE created_timestamp >= TIMESTAMP '2025-07-01'
    OR project_name NOT IN (SELECT e.project_name FROM access_errors e WHERE fault IS NULL)
UNION ALL
SELECT w.* EXCLUDE (unique_id), TIMESTAMP '2025-07-01'
FROM wanted_access_rows w JOIN access_errors USING (project_name) WHERE fault IS NULL
