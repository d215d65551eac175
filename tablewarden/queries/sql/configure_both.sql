-- uses: configure_access, configure_masking
-- Each project's numbered script.
SELECT project_name,
    row_number() OVER (PARTITION BY project_name ORDER BY
        list_position(['revoke', 'grant', 'detach', 'attach', 'error'], phase), statement) AS seq,
    phase, statement
FROM (
    FROM configure_access
    UNION ALL
    FROM configure_masking
    ANTI JOIN (FROM configure_access WHERE phase = 'error') USING (project_name)
)
