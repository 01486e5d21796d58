-- What annual_prices_stream returns, in plain SQL over the source tables registered as views under their own names.
SELECT c.name AS food_category, CAST(year(p.date_from) AS INTEGER) AS year, count(p.value) AS n_quotes,
       CAST(CAST((CASE WHEN (count(p.value)) = 0 THEN NULL ELSE sign(CAST(sum(p.value) * 100 AS HUGEINT)) * ((2 * abs(CAST(sum(p.value) * 100 AS HUGEINT)) + (count(p.value))) // (2 * (count(p.value)))) END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price
FROM food_prices p JOIN food_categories c ON p.category_code = c.code GROUP BY 1, 2
