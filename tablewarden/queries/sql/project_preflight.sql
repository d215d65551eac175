-- uses: eligible_nodes
-- Whether each project can be configured.
SELECT project_name,
    CASE WHEN unsupported THEN 'unsupported_engine'
        WHEN database_count > 1 THEN 'multiple_databases'
        WHEN node_count = 0 THEN 'no_nodes'
        WHEN NOT EXISTS (
            FROM access_rules r WHERE r.project_name = p.project_name AND r.database_name = p.home
        ) THEN 'no_database_config'
        ELSE 'ok' END AS status,
    if(database_count = 1, home, NULL) AS database_name, node_count, database_count
FROM (
    SELECT project_name, unsupported, count(unique_id) AS node_count,
        count(DISTINCT database_name) AS database_count, min(database_name) AS home
    FROM (
        SELECT project_name, bool_or(lower(adapter_type) IS DISTINCT FROM 'redshift') AS unsupported
        FROM manifest_nodes GROUP BY ALL
    ) LEFT JOIN eligible_nodes USING (project_name)
    GROUP BY ALL
) p
