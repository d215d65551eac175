-- uses: payslip_views
-- Per reader and day, the payslips and people whose pay was seen raw.
SELECT opened_by, (received_at AT TIME ZONE 'UTC')::DATE AS view_day,
    count(DISTINCT (payslip_id, revision)) AS raw_views, count(DISTINCT person_id) AS person_count
FROM payslip_views
WHERE opened_by IS NOT NULL AND NOT list_contains(hidden, 'gross_pay')
GROUP BY ALL
