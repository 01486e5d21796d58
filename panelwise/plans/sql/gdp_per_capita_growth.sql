-- What gdp_per_capita_growth returns, in plain SQL over the source tables registered as views under their own names.
WITH best AS (
    SELECT country, year, arg_max(gdp, (gdp, population)) AS gdp, arg_max(population, (gdp, population)) AS population
    FROM economies WHERE gdp IS NOT NULL AND population > 0 GROUP BY 1, 2
),
pc AS (SELECT country, year, (CASE WHEN (CAST(population AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(gdp * 100 AS HUGEINT)) * ((2 * abs(CAST(gdp * 100 AS HUGEINT)) + (CAST(population AS HUGEINT))) // (2 * (CAST(population AS HUGEINT)))) END) AS pc FROM best)
SELECT a.country, a.year, a.pc / 100.0 AS gdp_per_capita,
       (CASE WHEN (b.pc) = 0 THEN NULL ELSE sign(a.pc * 1000) * sign(b.pc) * ((2 * abs(a.pc * 1000) + abs(b.pc)) // (2 * abs(b.pc))) END) / 10.0 AS index_pct
FROM pc a LEFT JOIN pc b ON a.country = b.country AND b.year = a.year - 1
