-- uses: parsed_attachments, masking_statements, masking_errors
-- The attachments after every valid project's plan has run.
WITH steps AS (FROM masking_statements JOIN masking_errors USING (project_name) WHERE fault IS NULL)
SELECT database_name, schema_name, table_name, column_name,
    grantee_type, grantee, policy_name, priority
FROM parsed_attachments
ANTI JOIN (FROM steps WHERE phase = 'detach')
    USING (database_name, schema_name, model_name, column_name, grantee_type, grantee)
UNION
SELECT database_name, schema_name, model_name, column_name,
    grantee_type, grantee, policy, if(grantee_type = 'public', 0, 10)
FROM steps WHERE phase = 'attach'
