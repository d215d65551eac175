-- uses: payslips_by_rules
-- The published payslips.
SELECT * EXCLUDE (raw_key, employer_id) FROM payslips_by_rules
