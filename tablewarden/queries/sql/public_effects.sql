-- uses: parsed_attachments
-- For each column with attachments, whether those for the public leave it raw.
SELECT database_name, schema_name, table_name, column_name,
    coalesce(bool_and(unmasks) FILTER (grantee_type = 'public' AND priority = top), true)
        AS public_raw
FROM (
    SELECT *, max(priority) FILTER (grantee_type = 'public')
        OVER (PARTITION BY database_name, schema_name, table_name, column_name) AS top
    FROM parsed_attachments WHERE column_name IS NOT NULL
)
GROUP BY ALL
