-- What annual_wages_stream returns, in plain SQL over the source tables registered as views under their own names.
SELECT industry, year, n AS n_reports, CAST((CASE WHEN (100 * n) = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + (100 * n)) // (2 * (100 * n))) END) AS DECIMAL(18,0)) AS avg_wages
FROM (SELECT i.name AS industry, p.payroll_year AS year, 
             CAST(sum(p.value) * 100 AS HUGEINT) AS s, count(p.value) AS n
      FROM payroll p JOIN industry_branches i ON p.industry_branch_code = i.code
      WHERE p.value_type_code = 5958 AND p.calculation_code = 100
      GROUP BY ALL)
