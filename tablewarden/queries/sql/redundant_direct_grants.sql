-- uses: current_privileges, role_closure
-- Each user's own levels that the roles and groups held by that user give as well.
WITH pooled AS (
    SELECT database_name, schema_name, model_name, identity_type, identity_name,
        bool_or(access_level <> 'write') AS reads, bool_or(access_level <> 'read') AS writes,
        bool_or(access_level = 'all') AS owns
    FROM current_privileges GROUP BY ALL
)
SELECT own.identity_name AS user_name, own.database_name, own.schema_name, own.model_name,
    CASE WHEN own.owns THEN 'all' WHEN NOT own.writes THEN 'read' WHEN NOT own.reads THEN 'write'
        ELSE 'read_write' END AS access_level,
    first(held_type || ':' || held_name
        ORDER BY via.owns DESC, via.writes DESC, via.reads DESC, held_type, held_name) AS covered_by
FROM pooled own
JOIN role_closure USING (identity_type, identity_name)
JOIN pooled via ON via.identity_type = held_type AND via.identity_name = held_name
    AND via.database_name = own.database_name AND via.schema_name = own.schema_name
    AND via.model_name = own.model_name
WHERE own.identity_type = 'user' AND held_type <> 'user'
    AND (own.reads AND via.reads OR own.writes AND via.writes)
GROUP BY 1, 2, 3, 4, own.reads, own.writes, own.owns
HAVING bool_or(via.reads) >= own.reads AND bool_or(via.writes) >= own.writes
    AND bool_or(via.owns) >= own.owns
