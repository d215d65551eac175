-- uses: eligible_nodes
-- Each governed node with the columns of its model's first masking entry.
SELECT n.*, entry_id,
    coalesce([item FOR item IN masked_columns IF item.column_name IS NOT NULL], [])
        AS masked_columns
FROM eligible_nodes n
LEFT JOIN (
    FROM masking_rules QUALIFY entry_id = min(entry_id) OVER (PARTITION BY project_name, model_name)
) USING (project_name, model_name)
