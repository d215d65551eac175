-- uses: payslip_masks
-- The highest revision of each payslip, masked.
SELECT DISTINCT ON (masked.payslip_id) masked.payslip_id, revision, employer_id, masked.person_id,
    masked.full_name, masked.email, masked.gross_pay, ytd_cents, issued_at
FROM payslip_masks
ORDER BY revision DESC
