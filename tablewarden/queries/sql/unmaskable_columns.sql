-- uses: wanted_attachments, typed_columns
-- Listed columns that are missing or whose type has no mask.
SELECT w.*, if(data_type IS NULL, 'missing', 'unsupported_type') AS problem, data_type,
    (SELECT min(c.column_name) FROM typed_columns c
        WHERE c.database_name = w.database_name AND c.schema_name = w.schema_name
            AND c.model_name = w.model_name AND lower(c.column_name) = lower(w.column_name)
            AND t.data_type IS NULL) AS near_match
FROM (SELECT DISTINCT * EXCLUDE (grantee_type, grantee) FROM wanted_attachments) w
LEFT JOIN typed_columns t USING (database_name, schema_name, model_name, column_name)
WHERE mask_type IS NULL
