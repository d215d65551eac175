-- The mask type of each catalogue column.
SELECT database_name, schema_name, table_name, column_name,
    regexp_replace(split_part(lower(data_type), '(', 1), '^\s+|\s+$', '', 'g') AS base_type,
    CASE WHEN base_type IN ('varchar', 'character varying', 'nvarchar', 'text') THEN 'varchar'
        WHEN base_type IN ('char', 'character', 'nchar', 'bpchar') THEN 'char'
        WHEN base_type IN ('smallint', 'int2') THEN 'smallint'
        WHEN base_type IN ('integer', 'int', 'int4') THEN 'int'
        WHEN base_type IN ('bigint', 'int8') THEN 'bigint'
        WHEN base_type IN ('decimal', 'numeric') THEN 'decimal'
        WHEN base_type IN ('real', 'float4') THEN 'real'
        WHEN base_type IN ('double precision', 'float8', 'float') THEN 'double_precision'
        WHEN base_type IN ('timestamp', 'timestamp without time zone') THEN 'timestamp'
        WHEN base_type IN ('timestamptz', 'timestamp with time zone') THEN 'timestamptz'
        WHEN base_type IN ('time', 'time without time zone') THEN 'time'
        WHEN base_type IN ('timetz', 'time with time zone') THEN 'timetz'
        WHEN base_type IN ('boolean', 'bool') THEN 'boolean'
        WHEN base_type IN ('date', 'super') THEN base_type END AS mask_type
FROM catalog_columns
