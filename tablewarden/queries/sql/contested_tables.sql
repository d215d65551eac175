-- uses: eligible_nodes, effective_access
-- Tables that several nodes build.
SELECT database_name, schema_name, model_name, node_count, projects,
    count(reached) AS identity_count,
    count(*) FILTER (reached < node_count OR levels > 1) AS disputed_identities
FROM (
    SELECT database_name, schema_name, model_name, count(*) AS node_count,
        string_agg(DISTINCT project_name, ',' ORDER BY project_name) AS projects
    FROM eligible_nodes GROUP BY ALL HAVING count(*) > 1
)
LEFT JOIN (
    SELECT database_name, schema_name, model_name, identity_type, identity_name,
        count(*) AS reached, count(DISTINCT access_level) AS levels
    FROM effective_access GROUP BY ALL
) USING (database_name, schema_name, model_name)
GROUP BY ALL
