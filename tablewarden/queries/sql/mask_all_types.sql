-- uses: payslip_masks
-- The payslips with every column masked.
SELECT masked.* FROM payslip_masks
