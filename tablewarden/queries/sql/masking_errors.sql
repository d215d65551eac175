-- uses: project_preflight, unknown_mask_grantees
-- Each project with what keeps its masking from being configured, or null.
SELECT project_name,
    CASE WHEN status NOT IN ('ok', 'no_database_config') THEN status
        WHEN project_name IN (SELECT u.project_name FROM unknown_mask_grantees u)
            THEN 'unknown_grantee' END AS fault
FROM project_preflight
