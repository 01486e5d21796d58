-- What quarter_over_quarter_wages returns, in plain SQL over the source tables registered as views under their own names.
WITH q AS (
    SELECT industry, year, quarter, CAST((CASE WHEN (100 * n) = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + (100 * n)) // (2 * (100 * n))) END) AS DECIMAL(18,0)) AS avg_wages
    FROM (SELECT i.name AS industry, p.payroll_year AS year, p.payroll_quarter AS quarter,
             CAST(sum(p.value) * 100 AS HUGEINT) AS s, count(p.value) AS n
      FROM payroll p JOIN industry_branches i ON p.industry_branch_code = i.code
      WHERE p.value_type_code = 5958 AND p.calculation_code = 100 AND p.payroll_quarter IS NOT NULL
      GROUP BY ALL)
)
SELECT a.industry, a.year, a.quarter, a.avg_wages, b.avg_wages AS prev_avg_wages,
       (CASE WHEN (CAST(b.avg_wages AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(a.avg_wages AS HUGEINT) * 1000) * sign(CAST(b.avg_wages AS HUGEINT)) * ((2 * abs(CAST(a.avg_wages AS HUGEINT) * 1000) + abs(CAST(b.avg_wages AS HUGEINT))) // (2 * abs(CAST(b.avg_wages AS HUGEINT)))) END) / 1000.0 AS ratio
FROM q a JOIN q b ON a.industry = b.industry
     AND ((a.quarter > 1 AND b.year = a.year AND b.quarter = a.quarter - 1)
          OR (a.quarter = 1 AND b.year = a.year - 1 AND b.quarter = 4))
