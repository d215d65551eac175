-- The tables and views that exist.
SELECT DISTINCT database_name, schema_name, table_name AS model_name,
    if(lower(table_type) = 'base table', 'table', 'view') AS object_kind
FROM catalog_columns
