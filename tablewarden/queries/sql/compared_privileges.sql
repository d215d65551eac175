-- uses: current_privileges, held_privileges
-- The expected and the held privileges on the tables that the newest state names, and their schemas.
WITH tables AS (
    FROM (SELECT DISTINCT database_name, schema_name, model_name AS table_name
        FROM parsed_access_state WHERE is_current)
    SEMI JOIN catalog_columns USING (database_name, schema_name, table_name)
), stored AS (
    FROM (SELECT *, model_name AS table_name FROM current_privileges)
    NATURAL JOIN tables NATURAL JOIN identities
)
SELECT 'expected' AS side, database_name, schema_name, table_name, identity_type, identity_name,
    unnest(if(access_level = 'all', ['SELECT', 'INSERT', 'UPDATE', 'DELETE', 'DROP', 'REFERENCES'],
        string_split(privileges, ','))) AS privilege
FROM stored
UNION ALL BY NAME
SELECT 'expected' AS side, database_name, schema_name, '' AS table_name, identity_type,
    identity_name, 'USAGE' AS privilege
FROM stored
UNION ALL BY NAME
SELECT 'held' AS side, * FROM held_privileges
NATURAL JOIN (FROM tables UNION SELECT database_name, schema_name, '' FROM tables)
