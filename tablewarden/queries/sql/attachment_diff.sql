-- uses: wanted_attachments, applied_attachments
-- What to detach and what to attach.
SELECT project_name, 'detach' AS action, database_name, schema_name, model_name, column_name,
    grantee_type, grantee, policy_name
FROM applied_attachments NATURAL ANTI JOIN wanted_attachments
UNION ALL
SELECT project_name, 'attach', database_name, schema_name, model_name, column_name,
    grantee_type, grantee, NULL
FROM wanted_attachments NATURAL ANTI JOIN applied_attachments
