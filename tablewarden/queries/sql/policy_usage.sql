-- Registered policies against attached ones.
SELECT database_name, policy_name,
    CASE WHEN count(grantee) = 0 THEN 'unused' WHEN count(r.policy_name) = 0 THEN 'unregistered'
        ELSE 'used' END AS status,
    count(grantee) AS attachment_count,
    count(DISTINCT (schema_name, table_name)) FILTER (grantee IS NOT NULL) AS table_count,
    count(DISTINCT (grantee_type, grantee)) FILTER (grantee IS NOT NULL) AS grantee_count
FROM (SELECT DISTINCT * FROM policy_registry) r
FULL JOIN (SELECT DISTINCT * FROM attached_policies) USING (database_name, policy_name)
GROUP BY ALL
