-- What gdp_duplicate_conflicts returns, in plain SQL over the source tables registered as views under their own names.
SELECT country, year, count(*) AS copies, count(DISTINCT gdp) AS distinct_gdp,
       min(gdp) AS min_gdp, max(gdp) AS max_gdp, count(DISTINCT gdp) > 1 AS conflict
FROM economies GROUP BY country, year HAVING count(*) >= 2
