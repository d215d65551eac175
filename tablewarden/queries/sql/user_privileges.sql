-- uses: user_sources, current_privileges
-- What each user can do on each table.
SELECT user_name, database_name, schema_name, model_name,
    CASE WHEN bool_or(p.access_level = 'all') THEN 'all'
        WHEN count(DISTINCT p.access_level) = 1 THEN min(p.access_level)
        ELSE 'read_write' END AS access_level,
    count(DISTINCT (identity_type, identity_name)) AS source_count, bool_or(is_self) AS is_direct
FROM user_sources JOIN current_privileges p USING (identity_type, identity_name)
GROUP BY ALL
