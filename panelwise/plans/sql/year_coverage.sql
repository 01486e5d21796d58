-- What year_coverage returns, in plain SQL over the source tables registered as views under their own names.
WITH q AS (SELECT CAST(year(date_from) AS INTEGER) AS year, count(*) AS n FROM food_prices GROUP BY 1),
w AS (SELECT payroll_year AS year, count(*) AS n FROM payroll GROUP BY 1),
g AS (SELECT year, count(gdp) AS n FROM economies GROUP BY 1),
y AS (SELECT year FROM q UNION SELECT year FROM w UNION SELECT year FROM g)
SELECT y.year, coalesce(q.n, 0) AS n_quotes, coalesce(w.n, 0) AS n_payroll, coalesce(g.n, 0) AS n_gdp,
       coalesce(q.n, 0) > 0 AND coalesce(w.n, 0) > 0 AS is_common
FROM y LEFT JOIN q ON y.year = q.year LEFT JOIN w ON y.year = w.year LEFT JOIN g ON y.year = g.year
