-- uses: payslip_masks
-- The payslips with the columns masked that their rules list.
SELECT (payslip_id, revision) AS raw_key,
    if('payslip_id' IN listed, masked.payslip_id, payslip_id) AS payslip_id,
    if('revision' IN listed, masked.revision, revision) AS revision,
    if('employer_id' IN listed, masked.employer_id, employer_id) AS employer_id,
    if('person_id' IN listed, masked.person_id, person_id) AS person_id,
    if('badge_no' IN listed, masked.badge_no, badge_no) AS badge_no,
    if('full_name' IN listed, masked.full_name, full_name) AS full_name,
    if('email' IN listed, masked.email, email) AS email,
    if('country_code' IN listed, masked.country_code, country_code) AS country_code,
    if('pay_grade' IN listed, masked.pay_grade, pay_grade) AS pay_grade,
    if('gross_pay' IN listed, masked.gross_pay, gross_pay) AS gross_pay,
    if('tax_rate' IN listed, masked.tax_rate, tax_rate) AS tax_rate,
    if('ytd_cents' IN listed, masked.ytd_cents, ytd_cents) AS ytd_cents,
    if('birth_date' IN listed, masked.birth_date, birth_date::VARCHAR) AS birth_date,
    if('shift_start' IN listed, masked.shift_start, shift_start) AS shift_start,
    if('is_contractor' IN listed, masked.is_contractor, is_contractor) AS is_contractor,
    if('details' IN listed, masked.details, details) AS details
FROM (
    SELECT *, (
        SELECT [item.column_name FOR item IN masked_columns] FROM masking_rules
        WHERE project_name = 'core_mesh' AND model_name = 'payslips' ORDER BY entry_id LIMIT 1
    ) AS listed
    FROM payslip_masks
)
