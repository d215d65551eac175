-- uses: masking_statements, masking_errors
-- Each project's detaches and attaches, or its error.
SELECT project_name, phase, statement
FROM masking_statements JOIN masking_errors USING (project_name) WHERE fault IS NULL
UNION ALL
SELECT project_name, 'error', fault FROM masking_errors WHERE fault IS NOT NULL
