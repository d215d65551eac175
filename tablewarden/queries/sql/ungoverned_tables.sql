-- uses: eligible_nodes, parsed_access_state, parsed_masking_state
-- Tables that nothing claims.
SELECT *, (database_name, schema_name, table_name) IN (
    SELECT (a.database_name, a.schema_name, a.table_name) FROM attached_policies a
) AS has_attachments
FROM (
    SELECT database_name, schema_name, table_name, count(*) AS column_count
    FROM catalog_columns WHERE schema_name <> 'governance' GROUP BY ALL
)
ANTI JOIN (
    SELECT database_name, schema_name, model_name AS table_name FROM eligible_nodes
    UNION SELECT database_name, schema_name, model_name FROM parsed_access_state WHERE is_current
    UNION SELECT database_name, schema_name, model_name FROM parsed_masking_state WHERE is_current
) USING (database_name, schema_name, table_name)
