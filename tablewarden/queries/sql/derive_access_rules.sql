-- uses: eligible_nodes, held_privileges
-- The level that an identity holds on all nodes below a path, unless the folder above has the same.
WITH paths AS (
    SELECT project_name, database_name, schema_name, table_name, unique_id,
        unnest([left(path_key, n) FOR n IN range(1, length(path_key) + 1)
            IF substring(path_key, n, 1) = '/']) AS rule_path
    FROM (SELECT *, model_name AS table_name FROM eligible_nodes)
    SEMI JOIN catalog_columns USING (database_name, schema_name, table_name)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY project_name, database_name, rule_path) AS node_count
    FROM paths
), everywhere AS (
    SELECT project_name, database_name, identity_type, identity_name, rule_path, node_count,
        privilege
    FROM sized NATURAL JOIN held_privileges NATURAL JOIN identities
    GROUP BY ALL HAVING count(DISTINCT unique_id) = node_count
), levels AS (
    SELECT project_name, database_name, identity_type, identity_name, rule_path,
        CASE WHEN ['SELECT', 'INSERT', 'UPDATE', 'DELETE', 'DROP', 'REFERENCES'] <@ held THEN 'all'
            WHEN ['SELECT', 'INSERT', 'UPDATE'] <@ held THEN 'read_write'
            WHEN ['INSERT', 'UPDATE'] <@ held THEN 'write'
            WHEN ['SELECT'] <@ held THEN 'read' END AS access_level,
        node_count
    FROM (SELECT * EXCLUDE (privilege), list(privilege) AS held FROM everywhere GROUP BY ALL)
)
SELECT * EXCLUDE (above)
FROM (SELECT *, regexp_replace(rule_path, '[^/]*/$', '') AS above FROM levels)
NATURAL ANTI JOIN (SELECT * EXCLUDE (rule_path, node_count), rule_path AS above FROM levels)
WHERE access_level IS NOT NULL
