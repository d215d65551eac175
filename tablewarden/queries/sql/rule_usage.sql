-- uses: eligible_nodes, rule_matches
-- How many nodes each rule matches and decides.
SELECT rule_id, project_name,
    CASE WHEN rule_path IS NULL
            OR coalesce(access_level, '') NOT IN ('read', 'write', 'read_write', 'all')
            THEN 'invalid'
        WHEN NOT EXISTS (FROM eligible_nodes n
            WHERE n.project_name = r.project_name AND n.database_name = r.database_name)
            THEN 'other_database'
        WHEN hits IS NULL THEN 'dead' WHEN won = 0 THEN 'shadowed' ELSE 'active' END AS status,
    coalesce(hits, 0) AS matched_nodes, coalesce(won, 0) AS won_nodes
FROM access_rules r
LEFT JOIN (SELECT rule_id, count(*) AS hits, count(*) FILTER (wins) AS won
    FROM rule_matches GROUP BY ALL) USING (rule_id)
