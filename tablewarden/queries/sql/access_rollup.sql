-- uses: current_privileges
-- Current access by schema, by database and in total.
SELECT ['schema', 'database', 'total'][1 + grouping(p.database_name) + grouping(p.schema_name)]
        AS grain,
    coalesce(p.database_name, '') AS database_name, coalesce(p.schema_name, '') AS schema_name,
    count(DISTINCT what) AS table_count, count(DISTINCT who) AS identity_count,
    count(DISTINCT (what, who)) FILTER (access_level <> 'write') AS read_pairs,
    count(DISTINCT (what, who)) FILTER (access_level <> 'read') AS write_pairs,
    count(DISTINCT (what, who)) FILTER (access_level = 'all') AS all_pairs
FROM (
    SELECT *, [database_name, schema_name, model_name] AS what,
        [identity_type, identity_name] AS who
    FROM current_privileges
) p
GROUP BY ROLLUP (p.database_name, p.schema_name)
