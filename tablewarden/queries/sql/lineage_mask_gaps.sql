-- uses: eligible_nodes, wanted_masking_rows, typed_columns
-- Unlisted columns that an ancestor lists, by walking all routes that visit no node twice.
WITH RECURSIVE parents AS (
    SELECT DISTINCT project_name, unique_id, unnest(depends_on) AS parent FROM manifest_nodes
), routes AS (
    SELECT project_name, [unique_id] AS route FROM eligible_nodes
    UNION ALL
    SELECT r.project_name, list_append(route, parent)
    FROM routes r JOIN parents p ON p.project_name = r.project_name AND p.unique_id = route[-1]
    WHERE NOT list_contains(route, parent)
)
SELECT n.project_name, n.unique_id, c.column_name, w.unique_id AS source_id,
    (len(route) - 1)::INTEGER AS distance
FROM eligible_nodes n
JOIN typed_columns c USING (database_name, schema_name, model_name)
JOIN routes r ON r.project_name = n.project_name AND route[1] = n.unique_id
JOIN wanted_masking_rows w
    ON w.project_name = n.project_name AND w.unique_id = route[-1] AND w.column_name = c.column_name
QUALIFY distance > 0 AND row_number()
    OVER (PARTITION BY n.project_name, n.unique_id, c.column_name ORDER BY distance, source_id) = 1
