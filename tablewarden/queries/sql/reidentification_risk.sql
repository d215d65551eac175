-- Groups of fewer than five people.
SELECT employer_id, pay_grade, is_contractor, count(DISTINCT person_id) AS person_count,
    count(DISTINCT payslip_id) AS payslip_count
FROM payslips WHERE person_id IS NOT NULL
GROUP BY ALL HAVING person_count < 5
