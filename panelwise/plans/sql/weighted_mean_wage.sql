-- What weighted_mean_wage returns, in plain SQL over the source tables registered as views under their own names.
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
per AS (
    SELECT year, (CASE WHEN (nw * 100) = 0 THEN NULL ELSE sign(sw * 1000000) * ((2 * abs(sw * 1000000) + (nw * 100)) // (2 * (nw * 100))) END) AS w6, (CASE WHEN (ne * 100) = 0 THEN NULL ELSE sign(se * 1000000) * ((2 * abs(se * 1000000) + (ne * 100)) // (2 * (ne * 100))) END) AS e6,
           (CASE WHEN (nw * ne * 10000) = 0 THEN NULL ELSE sign(sw * se * 1000000) * ((2 * abs(sw * se * 1000000) + (nw * ne * 10000)) // (2 * (nw * ne * 10000))) END) AS we6
    FROM we WHERE se > 0
)
SELECT year, CAST((CASE WHEN (sum(e6)) = 0 THEN NULL ELSE sign(sum(we6)) * ((2 * abs(sum(we6)) + (sum(e6))) // (2 * (sum(e6)))) END) AS DECIMAL(18,0)) AS weighted_wage,
       CAST((CASE WHEN (count(*) * 1000000) = 0 THEN NULL ELSE sign(sum(w6)) * ((2 * abs(sum(w6)) + (count(*) * 1000000)) // (2 * (count(*) * 1000000))) END) AS DECIMAL(18,0)) AS unweighted_wage, count(*) AS n_industries
FROM per GROUP BY year
