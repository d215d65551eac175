-- uses: project_preflight, unknown_access_identities
-- Each project with what keeps its access from being configured, or null.
SELECT project_name,
    CASE WHEN status <> 'ok' THEN status WHEN unknown_count > 0 THEN 'unknown_identity' END AS fault
FROM project_preflight LEFT JOIN unknown_access_identities USING (project_name)
