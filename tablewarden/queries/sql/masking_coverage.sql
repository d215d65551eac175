-- uses: typed_columns, public_masks
-- Maskable and masked columns per schema.
SELECT database_name, schema_name, count(DISTINCT c.model_name) AS table_count,
    count(*) AS column_count, count(mask_type) AS maskable_columns,
    count(m.column_name) AS masked_columns, count(DISTINCT m.model_name) AS masked_tables,
    count(m.column_name) / count(*) AS masked_share
FROM typed_columns c NATURAL LEFT JOIN public_masks m
GROUP BY ALL
