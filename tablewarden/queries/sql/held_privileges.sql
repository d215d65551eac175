-- The warehouse's privileges, with ALL on a table spelled out and '' for the schema itself.
SELECT database_name, schema_name, coalesce(table_name, '') AS table_name, identity_type,
    identity_name, grantor,
    unnest(if(privilege = 'ALL' AND table_name <> '',
        ['SELECT', 'INSERT', 'UPDATE', 'DELETE', 'DROP', 'REFERENCES'], [privilege])) AS privilege
FROM granted_privileges
