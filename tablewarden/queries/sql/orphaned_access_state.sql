-- uses: parsed_access_state, catalog_objects
-- The stored access rows of each project, by what is wrong with them.
SELECT project_name, finding, count(*) AS row_count,
    count(DISTINCT (database_name, schema_name, model_name)) AS table_count,
    count(DISTINCT (identity_type, identity_name)) AS identity_count
FROM (
    SELECT s.*,
        CASE WHEN NOT is_current THEN 'superseded'
            WHEN grants IS NULL OR revokes IS NULL THEN 'unreadable'
            WHEN i.identity_name IS NULL THEN 'dropped_identity'
            WHEN o.model_name IS NULL THEN 'missing_table'
            WHEN len(grants) = 0 THEN 'no_access' ELSE 'live' END AS finding
    FROM parsed_access_state s
    LEFT JOIN identities i USING (identity_type, identity_name)
    LEFT JOIN catalog_objects o USING (database_name, schema_name, model_name, object_kind)
)
GROUP BY ALL
