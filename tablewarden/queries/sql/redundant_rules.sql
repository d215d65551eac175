-- Folder rules that repeat a path or restate the nearest rule above them.
WITH folder_rules AS (
    FROM access_rules
    WHERE ends_with(rule_path, '/') AND access_level IN ('read', 'write', 'read_write', 'all')
)
SELECT r.rule_id, project_name, r.rule_path,
    if(c.rule_path = r.rule_path, 'repeated', 'inherited') AS reason, c.rule_id AS covered_by
FROM folder_rules r
JOIN folder_rules c USING (project_name, database_name, identity_type, identity_name)
WHERE starts_with(r.rule_path, c.rule_path)
    AND (c.rule_path <> r.rule_path OR c.rule_id < r.rule_id)
QUALIFY row_number() OVER (PARTITION BY r.rule_id ORDER BY length(c.rule_path) DESC, c.rule_id) = 1
    AND (c.rule_path = r.rule_path OR c.access_level = r.access_level)
