-- uses: user_privileges, viewer_column_effects, public_effects
-- The readers of each column with attachments, and how many see it raw.
WITH viewers AS (
    FROM (
        SELECT c.*, user_name FROM public_effects c
        JOIN user_privileges p ON p.database_name = c.database_name
            AND p.schema_name = c.schema_name AND p.model_name = c.table_name
        WHERE access_level <> 'write'
    ) NATURAL FULL JOIN viewer_column_effects
)
SELECT database_name, schema_name, table_name, column_name, count(v.public_raw) AS reader_count,
    count(v.public_raw) FILTER (coalesce(effect = 'raw', v.public_raw)) AS raw_reader_count,
    count(*) FILTER (effect = 'raw' AND v.public_raw IS NULL) AS idle_exempt_count
FROM public_effects LEFT JOIN viewers v USING (database_name, schema_name, table_name, column_name)
GROUP BY ALL
