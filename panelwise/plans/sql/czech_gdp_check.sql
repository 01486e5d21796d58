-- What czech_gdp_check returns, in plain SQL over the source tables registered as views under their own names.
SELECT country, year, gdp FROM economies
WHERE gdp IS NOT NULL AND starts_with(country, 'Czech') ORDER BY country
