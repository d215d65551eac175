-- uses: current_privileges, effective_access, project_preflight
-- The levels that the pending rules would change.
SELECT project_name, database_name, schema_name, model_name, identity_type, identity_name,
    access_level AS old_level, new_level,
    CASE WHEN old_level IS NULL THEN 'added' WHEN new_level IS NULL THEN 'removed'
        WHEN old_level IN ('read', 'write') AND new_level IN ('read', 'write') THEN 'swapped'
        WHEN new_level = 'all' OR old_level IN ('read', 'write') THEN 'widened'
        ELSE 'narrowed' END AS change
FROM current_privileges
FULL JOIN (
    SELECT project_name, database_name, schema_name, model_name, identity_type, identity_name,
        CASE WHEN bool_or(access_level = 'all') THEN 'all'
            WHEN count(DISTINCT access_level) = 1 THEN min(access_level)
            ELSE 'read_write' END AS new_level
    FROM effective_access GROUP BY ALL
) USING (project_name, database_name, schema_name, model_name, identity_type, identity_name)
WHERE access_level IS DISTINCT FROM new_level
    AND project_name IN (SELECT p.project_name FROM project_preflight p WHERE status = 'ok')
