-- Staging tables against their live state tables.
WITH shapes AS (
    SELECT database_name, table_name, list(column_name ORDER BY column_name) AS fields,
        regexp_extract(table_name, '(?s)^temp_(.+)_[0-9]+_(access|masking)_config$',
            ['project', 'kind']) AS part
    FROM catalog_columns WHERE schema_name = 'governance' GROUP BY database_name, table_name
), staging AS (
    SELECT *, part.project || '_' || part.kind || '_config' AS live_table
    FROM shapes WHERE part.kind <> ''
)
SELECT s.database_name, s.table_name AS staging_table, live_table,
    l.fields IS NOT NULL AS live_exists,
    coalesce(array_to_string([f FOR f IN s.fields IF NOT list_contains(l.fields, f)], ','), '')
        AS added,
    coalesce(array_to_string([f FOR f IN l.fields IF NOT list_contains(s.fields, f)], ','), '')
        AS removed,
    coalesce(l.fields <> s.fields, false) AS should_drop
FROM staging s LEFT JOIN shapes l ON l.database_name = s.database_name AND l.table_name = live_table
