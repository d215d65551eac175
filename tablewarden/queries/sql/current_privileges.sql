-- uses: parsed_access_state
-- The privileges in each project's newest state.
SELECT project_name, database_name, schema_name, model_name, identity_type, identity_name,
    string_agg(DISTINCT privilege, ',' ORDER BY privilege) AS privileges,
    CASE WHEN bool_or(privilege = 'ALL') THEN 'all'
        WHEN bool_and(privilege = 'SELECT') THEN 'read'
        WHEN bool_or(privilege = 'SELECT') THEN 'read_write' ELSE 'write' END AS access_level
FROM (
    SELECT *, regexp_extract(unnest(grants), '^GRANT (SELECT|INSERT|UPDATE|ALL) ', 1) AS privilege
    FROM parsed_access_state WHERE is_current
)
WHERE privilege <> ''
GROUP BY ALL
