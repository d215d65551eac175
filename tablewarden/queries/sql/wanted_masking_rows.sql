-- uses: masked_nodes
-- Each governed node's masked columns, one per row.
SELECT project_name, unique_id, database_name, schema_name, model_name, entry_id,
    place::INTEGER AS position, masked_columns[place].column_name AS column_name,
    if(place > 0, coalesce(array_to_string(masked_columns[place].users_with_access, chr(10)), ''),
        NULL) AS users,
    if(place > 0, coalesce(array_to_string(masked_columns[place].roles_with_access, chr(10)), ''),
        NULL) AS roles
FROM (
    SELECT *, unnest(generate_series(least(1, len(masked_columns)), len(masked_columns))) AS place
    FROM masked_nodes
)
