-- What gdp_growth_index returns, in plain SQL over the source tables registered as views under their own names.
WITH gdp_levels AS (
    SELECT country, year, max(gdp) AS gdp FROM economies
    WHERE gdp IS NOT NULL AND starts_with(country, 'Czech') GROUP BY 1, 2
),
gdp_index AS (
    SELECT a.country, a.year,
           (CASE WHEN (CAST(b.gdp * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(a.gdp * 100 AS HUGEINT) * 1000) * sign(CAST(b.gdp * 100 AS HUGEINT)) * ((2 * abs(CAST(a.gdp * 100 AS HUGEINT) * 1000) + abs(CAST(b.gdp * 100 AS HUGEINT))) // (2 * abs(CAST(b.gdp * 100 AS HUGEINT)))) END) / 10.0 AS gdp_index_pct
    FROM gdp_levels a JOIN gdp_levels b ON a.country = b.country AND a.year = b.year + 1
)
SELECT country, year, gdp_index_pct FROM gdp_index
