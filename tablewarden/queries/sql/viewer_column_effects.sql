-- uses: parsed_attachments, user_sources
-- The winning attachment per user and column with a personal or role attachment.
WITH personal AS (
    SELECT user_name, database_name, schema_name, table_name, column_name, priority, unmasks
    FROM parsed_attachments
    JOIN user_sources ON identity_type = grantee_type AND identity_name = grantee
    WHERE column_name IS NOT NULL AND (is_self OR grantee_type = 'role')
), applying AS (
    FROM personal
    UNION ALL
    SELECT user_name, database_name, schema_name, table_name, column_name, a.priority, a.unmasks
    FROM personal
    JOIN parsed_attachments a USING (database_name, schema_name, table_name, column_name)
    WHERE grantee_type = 'public'
)
SELECT * EXCLUDE (unmasks), if(bool_and(unmasks), 'raw', 'masked') AS effect
FROM (
    FROM applying QUALIFY priority = max(priority)
        OVER (PARTITION BY user_name, database_name, schema_name, table_name, column_name)
)
GROUP BY ALL
