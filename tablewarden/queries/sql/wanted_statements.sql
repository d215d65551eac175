-- uses: eligible_nodes, effective_access
-- Every node with every configured identity, and the lists of their statements.
SELECT * EXCLUDE (access_level, who, privileges),
    if(access_level IS NULL, [], list_sort(list_append(
        [format('GRANT {} ON {}.{} TO {};', p, schema_name, model_name, who) FOR p IN privileges],
        format('GRANT USAGE ON SCHEMA {} TO {};', schema_name, who)))) AS grants,
    list_sort([format('REVOKE {} ON {}.{} FROM {};', p, schema_name, model_name, who)
        FOR p IN privileges]) AS revokes
FROM (
    SELECT n.*, i.identity_type, i.identity_name, access_level,
        if(i.identity_type IN ('role', 'group'), upper(i.identity_type) || ' ', '')
            || '"' || replace(i.identity_name, '"', '""') || '"' AS who,
        CASE access_level WHEN 'read' THEN ['SELECT'] WHEN 'write' THEN ['INSERT', 'UPDATE']
            WHEN 'read_write' THEN ['SELECT', 'INSERT', 'UPDATE'] WHEN 'all' THEN ['ALL']
            ELSE [] END AS privileges
    FROM eligible_nodes n
    JOIN (SELECT DISTINCT project_name, database_name, identity_type, identity_name
        FROM access_rules) i USING (project_name, database_name)
    LEFT JOIN effective_access USING (project_name, unique_id, identity_type, identity_name)
)
