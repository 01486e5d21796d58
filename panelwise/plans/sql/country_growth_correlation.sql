-- What country_growth_correlation returns, in plain SQL over the source tables registered as views under their own names.
WITH gdp_levels AS (
    SELECT country, year, max(gdp) AS gdp FROM economies WHERE gdp IS NOT NULL GROUP BY 1, 2
),
g AS (
    SELECT a.country, a.year,
           (CASE WHEN (CAST(b.gdp * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(a.gdp * 100 AS HUGEINT) * 1000) * sign(CAST(b.gdp * 100 AS HUGEINT)) * ((2 * abs(CAST(a.gdp * 100 AS HUGEINT) * 1000) + abs(CAST(b.gdp * 100 AS HUGEINT))) // (2 * abs(CAST(b.gdp * 100 AS HUGEINT)))) END) / 10.0 AS gdp_index_pct
    FROM gdp_levels a JOIN gdp_levels b ON a.country = b.country AND a.year = b.year + 1
),
ref AS (SELECT year, gdp_index_pct AS r FROM g WHERE country = 'Czech Republic' AND gdp_index_pct IS NOT NULL)
SELECT g.country, count(*) AS n_years,
       CASE WHEN count(*) >= 3 AND min(r) < max(r) AND min(gdp_index_pct) < max(gdp_index_pct)
            THEN corr(r, gdp_index_pct) END AS corr
FROM g JOIN ref ON g.year = ref.year
WHERE g.country <> 'Czech Republic' AND g.gdp_index_pct IS NOT NULL GROUP BY g.country
