-- uses: eligible_nodes
-- What each masking entry achieves.
WITH entries AS (
    SELECT entry_id, project_name, model_name,
        coalesce(list_distinct([item.column_name FOR item IN masked_columns]), []) AS listed,
        min(entry_id) OVER (PARTITION BY project_name, model_name) AS first_id,
        (SELECT count(*) FROM eligible_nodes n
            WHERE n.project_name = r.project_name AND n.model_name = r.model_name) AS node_count
    FROM masking_rules r
)
SELECT e.entry_id, e.project_name, e.model_name,
    CASE WHEN e.entry_id > e.first_id THEN 'shadowed' WHEN e.node_count = 0 THEN 'no_node'
        WHEN len(e.listed) = 0 THEN 'empty' WHEN e.node_count > 1 THEN 'several_nodes'
        ELSE 'ok' END AS status,
    e.node_count, len([c FOR c IN e.listed IF NOT list_contains(f.listed, c)]) AS lost_columns
FROM entries e JOIN entries f ON f.entry_id = e.first_id
