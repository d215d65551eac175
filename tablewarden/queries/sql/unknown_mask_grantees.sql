-- uses: attachment_diff
-- The absent users and roles that are about to be exempted.
SELECT project_name, grantee_type, grantee,
    count(DISTINCT (database_name, schema_name, model_name, column_name)) AS column_count
FROM attachment_diff
ANTI JOIN identities ON identity_type = grantee_type AND identity_name = grantee
WHERE action = 'attach' AND grantee_type <> 'public'
GROUP BY ALL
