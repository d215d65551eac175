-- The payslips under three user-defined masks and a built-in one.
SELECT payslip_id, revision, md5(full_name) AS full_name,
    '***' || regexp_extract(email, '@[^@]*$') AS email,
    make_date(year(birth_date), 1, 1) AS birth_date,
    try_cast(floor(gross_pay / 500) * 500 AS DECIMAL(12, 2)) AS gross_pay
FROM payslips
