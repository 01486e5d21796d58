-- What fte_wage_premium returns, in plain SQL over the source tables registered as views under their own names.
WITH c AS (SELECT i.name AS industry, p.payroll_year AS year, p.calculation_code AS calc,
             CAST(sum(p.value) * 100 AS HUGEINT) AS s, count(p.value) AS n
      FROM payroll p JOIN industry_branches i ON p.industry_branch_code = i.code
      WHERE p.value_type_code = 5958
      GROUP BY ALL),
m AS (
    SELECT industry, year,
           max(CASE WHEN calc = 100 THEN CAST((CASE WHEN (100 * n) = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + (100 * n)) // (2 * (100 * n))) END) AS DECIMAL(18,0)) END) AS wage_physical,
           max(CASE WHEN calc = 200 THEN CAST((CASE WHEN (100 * n) = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + (100 * n)) // (2 * (100 * n))) END) AS DECIMAL(18,0)) END) AS wage_fte
    FROM c GROUP BY 1, 2
)
SELECT industry, year, wage_physical, wage_fte,
       (CASE WHEN (CAST(wage_physical AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(wage_fte - wage_physical AS HUGEINT) * 10000) * sign(CAST(wage_physical AS HUGEINT)) * ((2 * abs(CAST(wage_fte - wage_physical AS HUGEINT) * 10000) + abs(CAST(wage_physical AS HUGEINT))) // (2 * abs(CAST(wage_physical AS HUGEINT)))) END) / 100.0 AS premium_pct
FROM m WHERE wage_physical IS NOT NULL AND wage_fte IS NOT NULL
