-- uses: access_statements, access_errors
-- Each project's revokes and grants, or its error.
SELECT project_name, phase, statement
FROM access_statements JOIN access_errors USING (project_name) WHERE fault IS NULL
UNION ALL
SELECT project_name, 'error', fault FROM access_errors WHERE fault IS NOT NULL
