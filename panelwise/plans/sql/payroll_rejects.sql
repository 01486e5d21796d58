-- What payroll_rejects returns, in plain SQL over the source tables registered as views under their own names.
SELECT DISTINCT payroll_id,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN value < 0 THEN 'negative_value'
            WHEN industry_branch_code IS NOT NULL
                 AND industry_branch_code NOT IN (SELECT code FROM industry_branches) THEN 'unknown_industry'
            WHEN (value_type_code = 5958 AND unit_code <> 200)
                 OR (value_type_code = 316 AND unit_code <> 80403) THEN 'unit_mismatch' END AS reason
FROM payroll
WHERE value IS NULL OR value < 0
   OR (industry_branch_code IS NOT NULL AND industry_branch_code NOT IN (SELECT code FROM industry_branches))
   OR (value_type_code = 5958 AND unit_code <> 200) OR (value_type_code = 316 AND unit_code <> 80403)
