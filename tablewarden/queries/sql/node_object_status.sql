-- uses: eligible_nodes, catalog_objects
-- Whether each governed node exists in the warehouse.
SELECT project_name, unique_id, database_name, schema_name, model_name, n.object_kind,
    CASE WHEN bool_or(o.object_kind = n.object_kind) THEN 'exists'
        WHEN count(o.object_kind) > 0 THEN 'kind_mismatch' ELSE 'missing' END AS status
FROM eligible_nodes n LEFT JOIN catalog_objects o USING (database_name, schema_name, model_name)
GROUP BY ALL
