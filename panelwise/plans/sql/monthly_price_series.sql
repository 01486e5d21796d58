-- What monthly_price_series returns, in plain SQL over the source tables registered as views under their own names.
SELECT food_category, year, month,
       CAST(CAST((CASE WHEN (n) = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + (n)) // (2 * (n))) END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price, n AS n_quotes
FROM (SELECT c.name AS food_category, CAST(year(p.date_from) AS INTEGER) AS year,
             CAST(month(p.date_from) AS INTEGER) AS month,
             CAST(sum(p.value) * 100 AS HUGEINT) AS s, count(p.value) AS n
      FROM food_prices p JOIN food_categories c ON p.category_code = c.code GROUP BY 1, 2, 3)
