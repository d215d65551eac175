-- uses: payslips_by_rules
-- Each revision of a payslip once, masked by the rules.
SELECT DISTINCT ON (raw_key) payslip_id, revision, employer_id, person_id, badge_no,
    full_name, email, country_code, gross_pay, ytd_cents, details
FROM payslips_by_rules
