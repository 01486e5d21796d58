-- What wage_bill returns, in plain SQL over the source tables registered as views under their own names.
WITH w AS (SELECT i.name AS industry, p.payroll_year AS year, 
             CAST(sum(p.value) * 100 AS HUGEINT) AS s, count(p.value) AS n
      FROM payroll p JOIN industry_branches i ON p.industry_branch_code = i.code
      WHERE p.value_type_code = 5958 AND p.calculation_code = 100
      GROUP BY ALL),
e AS (SELECT i.name AS industry, p.payroll_year AS year, 
             CAST(sum(p.value) * 100 AS HUGEINT) AS s, count(p.value) AS n
      FROM payroll p JOIN industry_branches i ON p.industry_branch_code = i.code
      WHERE p.value_type_code = 316 AND p.calculation_code = 100
      GROUP BY ALL),
we AS (SELECT w.industry, w.year, w.s AS sw, w.n AS nw, e.s AS se, e.n AS ne
       FROM w JOIN e ON w.industry = e.industry AND w.year = e.year WHERE w.n > 0 AND e.n > 0),
b AS (SELECT industry, year, CAST((CASE WHEN (nw * ne * 10000) = 0 THEN NULL ELSE sign(sw * se * 1000) * ((2 * abs(sw * se * 1000) + (nw * ne * 10000)) // (2 * (nw * ne * 10000))) END) AS DECIMAL(28,0)) AS wage_bill_czk FROM we)
SELECT industry, year, wage_bill_czk,
       (CASE WHEN (CAST(sum(wage_bill_czk) OVER (PARTITION BY year) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(wage_bill_czk AS HUGEINT) * 10000) * ((2 * abs(CAST(wage_bill_czk AS HUGEINT) * 10000) + (CAST(sum(wage_bill_czk) OVER (PARTITION BY year) AS HUGEINT))) // (2 * (CAST(sum(wage_bill_czk) OVER (PARTITION BY year) AS HUGEINT)))) END) / 100.0 AS share_pct
FROM b
