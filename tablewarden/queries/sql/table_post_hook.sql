-- uses: parsed_access_state, parsed_masking_state, typed_columns
-- The payslips' grants after any build, and their attaches after a full refresh.
WITH built AS (
    SELECT 'core_mesh' AS project_name, 'core_dw' AS database_name, 'payroll' AS schema_name,
        'payslips' AS model_name, true AS is_current, unnest([true, false]) AS full_refresh
), listed AS (
    FROM (SELECT *, unnest(masked_columns, max_depth := 2) FROM parsed_masking_state NATURAL JOIN built)
    JOIN typed_columns USING (database_name, schema_name, model_name, column_name)
    WHERE full_refresh AND mask_type IS NOT NULL
), exempt AS (
    FROM (
        SELECT *, 'user' AS identity_type, unnest(users_with_access) AS identity_name FROM listed
        UNION ALL SELECT *, 'role', unnest(roles_with_access) FROM listed
    ) NATURAL JOIN identities
), statements AS (
    SELECT full_refresh, 'grant' AS phase, '' AS column_name, false AS is_exemption,
        unnest(grants) AS statement
    FROM parsed_access_state NATURAL JOIN built NATURAL JOIN identities
    UNION ALL
    SELECT true, 'attach', column_name, false,
        format('ATTACH MASKING POLICY core_mesh_mask_{} ON payroll.payslips("{}") TO PUBLIC;',
            mask_type, replace(column_name, '"', '""'))
    FROM listed
    UNION ALL
    SELECT true, 'attach', column_name, true,
        format('ATTACH MASKING POLICY core_mesh_unmask_{} ON payroll.payslips("{}") TO {}"{}" {};',
            mask_type, replace(column_name, '"', '""'), if(identity_type = 'role', 'ROLE ', ''),
            replace(identity_name, '"', '""'), 'PRIORITY 10')
    FROM exempt
)
SELECT full_refresh,
    row_number() OVER (PARTITION BY full_refresh
        ORDER BY phase DESC, column_name, is_exemption, statement) AS seq,
    phase, statement
FROM statements
