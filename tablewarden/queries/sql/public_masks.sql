-- uses: parsed_attachments
-- The columns that are masked for everybody.
SELECT DISTINCT database_name, schema_name, model_name, column_name
FROM parsed_attachments WHERE grantee_type = 'public' AND NOT unmasks
