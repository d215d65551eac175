-- uses: payslip_views
-- Each payslip as its reader sees it.
SELECT payslip_id, revision, opened_by,
    if('person_id' IN hidden, masked.person_id, person_id) AS person_id,
    if('full_name' IN hidden, masked.full_name, full_name) AS full_name,
    if('email' IN hidden, masked.email, email) AS email,
    if('gross_pay' IN hidden, masked.gross_pay, gross_pay) AS gross_pay
FROM payslip_views
