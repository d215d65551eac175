-- uses: wanted_attachments, typed_columns, public_masks, current_privileges
-- Columns that should have a public mask and lack it.
SELECT e.*,
    (SELECT count(DISTINCT (identity_type, identity_name))
        FROM current_privileges p JOIN identities USING (identity_type, identity_name)
        WHERE p.database_name = e.database_name AND p.schema_name = e.schema_name
            AND p.model_name = e.model_name AND access_level <> 'write') AS reader_count,
    (SELECT max(finished_at) FROM model_runs r
        WHERE r.database_name = e.database_name AND r.schema_name = e.schema_name
            AND r.model_name = e.model_name) AS last_built
FROM (
    SELECT database_name, schema_name, model_name, column_name
    FROM wanted_attachments NATURAL JOIN typed_columns
    EXCEPT FROM public_masks
) e
