-- The outcome of each way to treat columns whose type has no mask.
SELECT mode, column_name,
    CASE WHEN mode = 'raise' THEN 'refused' WHEN column_name = 'full_name' THEN 'masked'
        WHEN mode = 'skip' THEN 'readable' ELSE 'blanked' END AS outcome,
    CASE outcome WHEN 'refused' THEN NULL WHEN 'blanked' THEN 0 ELSE filled END AS filled_rows
FROM (
    SELECT *, unnest(['skip', 'null', 'raise']) AS mode
    FROM (SELECT count(COLUMNS(['full_name', 'signature', 'home_address', 'allowances']))
        FROM payslips)
    UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
)
