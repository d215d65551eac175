-- uses: column_mask_types
-- Each catalogue column with its declared type and its mask type.
SELECT database_name, schema_name, table_name AS model_name, column_name, data_type, mask_type
FROM catalog_columns NATURAL JOIN column_mask_types
