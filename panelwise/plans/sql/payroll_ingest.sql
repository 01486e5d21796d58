-- What payroll_ingest returns, in plain SQL over the source tables registered as views under their own names.
SELECT DISTINCT * FROM payroll
WHERE value >= 0
  AND (industry_branch_code IS NULL OR industry_branch_code IN (SELECT code FROM industry_branches))
  AND NOT ((value_type_code = 5958 AND unit_code <> 200) OR (value_type_code = 316 AND unit_code <> 80403))
