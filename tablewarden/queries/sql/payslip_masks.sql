-- uses: bigint_hashes, int_hashes
-- Each payslip beside a struct of all its masked values.
SELECT *, {
    payslip_id: (SELECT hashed FROM bigint_hashes WHERE raw = payslip_id),
    revision: (SELECT hashed FROM int_hashes WHERE raw = revision),
    employer_id: (SELECT hashed FROM bigint_hashes WHERE raw = employer_id),
    person_id: (SELECT hashed FROM bigint_hashes WHERE raw = person_id),
    badge_no: (SELECT hashed FROM int_hashes WHERE raw = badge_no),
    full_name: md5(full_name), email: md5(email), country_code: '**', pay_grade: -999::SMALLINT,
    gross_pay: -999::DECIMAL(12, 2), tax_rate: NULL::DECIMAL(4, 2),
    ytd_cents: (SELECT hashed FROM bigint_hashes WHERE raw = ytd_cents),
    hours_worked: -999::FLOAT, bonus_factor: -999::DOUBLE, birth_date: '0001-01-01',
    shift_start: '00:00:00', issued_at: '0001-01-01 00:00:00', received_at: '0001-01-01 00:00:00',
    is_contractor: false, details: '{"*": "*"}', remark: md5(remark), opened_by: md5(opened_by)
} AS masked
FROM payslips
