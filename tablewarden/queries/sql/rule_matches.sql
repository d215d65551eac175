-- uses: eligible_nodes
-- Every valid rule tested against every node of its project, and whether it wins there.
SELECT n.*, identity_type, identity_name, access_level, rule_id,
    row_number() OVER (
        PARTITION BY n.project_name, unique_id, identity_type, identity_name
        ORDER BY len(string_split(rule_path, '/')) DESC, rule_id
    ) = 1 AS wins
FROM eligible_nodes n JOIN access_rules r USING (project_name, database_name)
WHERE starts_with(path_key, rule_path) AND access_level IN ('read', 'write', 'read_write', 'all')
