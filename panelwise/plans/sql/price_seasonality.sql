-- What price_seasonality returns, in plain SQL over the source tables registered as views under their own names.
WITH m AS (
    SELECT c.name AS food_category, CAST(year(p.date_from) AS INTEGER) AS year, CAST(month(p.date_from) AS INTEGER) AS month,
           CAST(sum(p.value) * 100 AS HUGEINT) AS s, count(p.value) AS n
    FROM food_prices p JOIN food_categories c ON p.category_code = c.code GROUP BY 1, 2, 3
),
a AS (SELECT food_category, year, sum(s) AS sa, sum(n) AS na FROM m GROUP BY 1, 2),
r AS (
    SELECT m.food_category, m.month, (CASE WHEN (m.n * a.sa) = 0 THEN NULL ELSE sign(m.s * a.na * 1000000000000) * sign(m.n * a.sa) * ((2 * abs(m.s * a.na * 1000000000000) + abs(m.n * a.sa)) // (2 * abs(m.n * a.sa))) END) AS s12
    FROM m JOIN a ON m.food_category = a.food_category AND m.year = a.year
    WHERE m.n > 0 AND a.na > 0 AND a.sa <> 0
)
SELECT food_category, month, (CASE WHEN (count(s12) * 1000000000) = 0 THEN NULL ELSE sign(sum(s12)) * ((2 * abs(sum(s12)) + (count(s12) * 1000000000)) // (2 * (count(s12) * 1000000000))) END) / 10.0 AS seasonal_index,
       count(s12) AS n_years
FROM r GROUP BY 1, 2
