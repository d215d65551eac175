-- The nodes that each project governs.
SELECT project_name, unique_id, model_type, database_name, schema_name, model_name, materialization,
    '/' || replace(replace(file_path, '\', '/'), if(model_type = 'seed', '.csv', '.sql'), '/')
        AS path_key,
    if(lower(materialization) = 'view', 'view', 'table') AS object_kind
FROM (SELECT DISTINCT *, split_part(unique_id, '.', 1) AS model_type FROM manifest_nodes)
WHERE package_name = project_name AND database_name IS NOT NULL
    AND (model_type IN ('seed', 'snapshot')
        OR model_type = 'model' AND materialization <> 'ephemeral')
