-- uses: eligible_nodes
-- Differences between a project's rules for its own database and for others.
WITH pairs AS (
    SELECT DISTINCT project_name, home, database_name AS other_database
    FROM access_rules
    JOIN (SELECT project_name, min(database_name) AS home FROM eligible_nodes
        GROUP BY ALL HAVING count(DISTINCT database_name) = 1) USING (project_name)
    WHERE database_name <> home
), levels AS (
    SELECT project_name, home, other_database, database_name, identity_type, identity_name,
        rule_path, arg_min(access_level, rule_id) AS access_level
    FROM access_rules JOIN pairs USING (project_name)
    WHERE rule_path IS NOT NULL AND access_level IN ('read', 'write', 'read_write', 'all')
    GROUP BY ALL
)
SELECT project_name, other_database, identity_type, identity_name, rule_path,
    h.access_level AS home_level, o.access_level AS other_level,
    CASE WHEN other_level IS NULL THEN 'only_home' WHEN home_level IS NULL THEN 'only_other'
        ELSE 'level' END AS difference
FROM (FROM levels WHERE database_name = home) h
FULL JOIN (FROM levels WHERE database_name = other_database) o
    USING (project_name, other_database, identity_type, identity_name, rule_path)
WHERE h.access_level IS DISTINCT FROM o.access_level
