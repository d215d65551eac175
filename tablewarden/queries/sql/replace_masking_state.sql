-- uses: parsed_masking_state, masked_nodes, masking_errors
-- The masking state after a run at the start of July 2025, one row per column.
WITH kept AS (
    FROM parsed_masking_state
    WHERE created_timestamp >= TIMESTAMP '2025-07-01'
        OR project_name NOT IN (SELECT e.project_name FROM masking_errors e WHERE fault IS NULL)
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2025-07-01' AS created_timestamp
    FROM masked_nodes JOIN masking_errors USING (project_name) WHERE fault IS NULL
)
SELECT project_name, database_name, schema_name, model_name, materialization,
    place::INTEGER AS position, masked_columns[place].column_name AS column_name,
    if(place > 0, coalesce(array_to_string(masked_columns[place].users_with_access, chr(10)), ''),
        NULL) AS users,
    if(place > 0, coalesce(array_to_string(masked_columns[place].roles_with_access, chr(10)), ''),
        NULL) AS roles,
    created_timestamp
FROM (
    SELECT *, unnest(generate_series(least(1, len(masked_columns)), len(masked_columns))) AS place
    FROM kept
)
