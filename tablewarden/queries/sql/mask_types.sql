-- The types that have a mask.
SELECT unnest(['varchar', 'char', 'smallint', 'int', 'bigint', 'decimal', 'real',
    'double_precision', 'date', 'timestamp', 'timestamptz', 'time', 'timetz', 'boolean', 'super'])
    AS mask_type
