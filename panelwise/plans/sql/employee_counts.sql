-- What employee_counts returns, in plain SQL over the source tables registered as views under their own names.
SELECT industry, year,
       CAST(CAST((CASE WHEN (n) = 0 THEN NULL ELSE sign(s * 10) * ((2 * abs(s * 10) + (n)) // (2 * (n))) END) AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) AS employees_k, n AS n_reports
FROM (SELECT i.name AS industry, p.payroll_year AS year,
             CAST(sum(p.value) * 100 AS HUGEINT) AS s, count(p.value) AS n
      FROM payroll p JOIN industry_branches i ON p.industry_branch_code = i.code
      WHERE p.value_type_code = 316 AND p.calculation_code = 100
      GROUP BY 1, 2)
