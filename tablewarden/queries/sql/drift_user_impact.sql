-- uses: compared_privileges, user_sources
-- What each user should be able to do on each table against what it really can.
WITH of_users AS (
    SELECT DISTINCT side, user_name, database_name, schema_name, table_name, privilege
    FROM compared_privileges JOIN user_sources USING (identity_type, identity_name)
), of_public AS (
    SELECT DISTINCT database_name, schema_name, table_name, privilege
    FROM compared_privileges WHERE side = 'held' AND identity_type = 'public'
), judged AS (
    SELECT user_name, database_name, schema_name, table_name, privilege,
        bool_or(side = 'expected') AS should, bool_or(side = 'held') AS holds
    FROM of_users WHERE table_name <> '' GROUP BY ALL
), resolved AS (
    SELECT *, (holds OR is_public IS NOT NULL) AND coalesce(may_use, is_open, false) AS can
    FROM judged
    NATURAL LEFT JOIN (SELECT *, true AS is_public FROM of_public)
    NATURAL LEFT JOIN (SELECT user_name, database_name, schema_name, true AS may_use FROM of_users
        WHERE side = 'held' AND table_name = '' AND privilege = 'USAGE')
    NATURAL LEFT JOIN (SELECT database_name, schema_name, true AS is_open FROM of_public
        WHERE table_name = '' AND privilege = 'USAGE')
)
SELECT user_name, database_name, schema_name, table_name,
    coalesce(string_agg(privilege, ',' ORDER BY privilege) FILTER (can), '') AS gained,
    coalesce(string_agg(privilege, ',' ORDER BY privilege) FILTER (should), '') AS lost
FROM resolved
WHERE should AND NOT can OR can AND NOT should AND is_public IS NULL
GROUP BY user_name, database_name, schema_name, table_name
