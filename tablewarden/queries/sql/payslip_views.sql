-- uses: payslip_masks, viewer_column_effects, public_effects
-- Each payslip with the list of columns that are hidden from its reader.
SELECT p.*, (
    SELECT coalesce(list(c.column_name), []) FROM public_effects c
    WHERE c.database_name = 'core_dw' AND c.schema_name = 'payroll' AND c.table_name = 'payslips'
        AND NOT coalesce((
            SELECT effect = 'raw' FROM viewer_column_effects e
            WHERE e.database_name = c.database_name AND e.schema_name = c.schema_name
                AND e.table_name = c.table_name AND e.column_name = c.column_name
                AND e.user_name = p.opened_by
        ), public_raw)
) AS hidden
FROM payslip_masks p
