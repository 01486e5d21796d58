-- What regional_price_index returns, in plain SQL over the source tables registered as views under their own names.
WITH r AS (
    SELECT p.region_code, c.name AS food_category, CAST(year(p.date_from) AS INTEGER) AS year,
           CAST(CAST((CASE WHEN (count(p.value)) = 0 THEN NULL ELSE sign(CAST(sum(p.value) * 100 AS HUGEINT)) * ((2 * abs(CAST(sum(p.value) * 100 AS HUGEINT)) + (count(p.value))) // (2 * (count(p.value)))) END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price
    FROM food_prices p JOIN food_categories c ON p.category_code = c.code GROUP BY 1, 2, 3
)
SELECT a.region_code, a.food_category, a.year, b.avg_price AS prev_avg_price, a.avg_price,
       (CASE WHEN (CAST(b.avg_price * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(a.avg_price * 100 AS HUGEINT) * 10000) * sign(CAST(b.avg_price * 100 AS HUGEINT)) * ((2 * abs(CAST(a.avg_price * 100 AS HUGEINT) * 10000) + abs(CAST(b.avg_price * 100 AS HUGEINT))) // (2 * abs(CAST(b.avg_price * 100 AS HUGEINT)))) END) / 100.0 AS index_pct
FROM r a JOIN r b ON a.region_code IS NOT DISTINCT FROM b.region_code AND a.food_category = b.food_category
     AND a.year = b.year + 1
