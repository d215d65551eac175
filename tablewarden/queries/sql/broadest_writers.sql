-- uses: current_privileges
-- The three identities that can change the most tables of each database.
SELECT database_name,
    row_number() OVER (
        PARTITION BY database_name ORDER BY writable_tables DESC, identity_type, identity_name
    )::INTEGER AS place,
    identity_type, identity_name, writable_tables, writable_tables / all_tables AS share
FROM (
    SELECT database_name, identity_type, identity_name,
        count(DISTINCT (schema_name, model_name)) AS writable_tables
    FROM current_privileges WHERE access_level <> 'read' GROUP BY ALL
)
JOIN (
    SELECT database_name, count(DISTINCT (schema_name, model_name)) AS all_tables
    FROM current_privileges GROUP BY ALL
) USING (database_name)
QUALIFY place <= 3
