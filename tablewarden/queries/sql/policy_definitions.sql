-- uses: mask_types
-- What follows a generated policy's name in the statement that creates it, by the name's ending.
WITH typed AS (
    SELECT *, if(mask_type = 'varchar', 'varchar(max)', replace(mask_type, '_', ' ')) AS input_type,
        unnest(['_mask_', '_unmask_']) AS effect
    FROM mask_types
)
SELECT effect || mask_type AS ending, format(' WITH (_input {}) USING ({});', input_type, CASE
    WHEN effect = '_unmask_' THEN '_input'
    WHEN mask_type = 'varchar' THEN 'MD5(_input)'
    WHEN mask_type = 'int' THEN 'MURMUR3_32_HASH(_input)'
    WHEN mask_type = 'bigint' THEN 'FNV_HASH(_input)'
    WHEN mask_type = 'boolean' THEN 'false'
    ELSE CASE
        WHEN mask_type = 'char' THEN '''***'''
        WHEN mask_type IN ('smallint', 'real') THEN '-999'
        WHEN mask_type IN ('decimal', 'double_precision') THEN '-999.0'
        WHEN mask_type = 'date' THEN '''0001-01-01'''
        WHEN mask_type IN ('timestamp', 'timestamptz') THEN '''0001-01-01 00:00:00'''
        WHEN mask_type IN ('time', 'timetz') THEN '''00:00:00'''
        ELSE 'json_parse(''{"*": "*"}'')' END || '::' || input_type
    END) AS definition
FROM typed
