-- uses: compared_privileges
-- The privileges that are on one side only.
SELECT database_name, schema_name, table_name, identity_type, identity_name, privilege,
    if(min(side) = 'held', 'extra', 'missing') AS drift,
    coalesce(string_agg(DISTINCT grantor, ',' ORDER BY grantor), '') AS grantors
FROM compared_privileges
GROUP BY database_name, schema_name, table_name, identity_type, identity_name, privilege
HAVING count(DISTINCT side) = 1
