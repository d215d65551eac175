-- uses: parsed_attachments, typed_columns, mask_types
-- Attached policies made for another type than their column has.
SELECT database_name, schema_name, table_name, column_name, policy_name,
    t.mask_type AS policy_type, data_type, c.mask_type,
    count(DISTINCT (grantee_type, grantee)) AS grantee_count
FROM parsed_attachments
JOIN typed_columns c USING (database_name, schema_name, model_name, column_name)
JOIN mask_types t ON ends_with(policy_name, '_mask_' || t.mask_type)
    OR ends_with(policy_name, '_unmask_' || t.mask_type)
WHERE c.mask_type IS DISTINCT FROM t.mask_type
GROUP BY ALL
