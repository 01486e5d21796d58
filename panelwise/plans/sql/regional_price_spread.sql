-- What regional_price_spread returns, in plain SQL over the source tables registered as views under their own names.
WITH r AS (
    SELECT p.region_code, c.name AS food_category, CAST(year(p.date_from) AS INTEGER) AS year,
           CAST(CAST((CASE WHEN (count(p.value)) = 0 THEN NULL ELSE sign(CAST(sum(p.value) * 100 AS HUGEINT)) * ((2 * abs(CAST(sum(p.value) * 100 AS HUGEINT)) + (count(p.value))) // (2 * (count(p.value)))) END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price
    FROM food_prices p JOIN food_categories c ON p.category_code = c.code GROUP BY 1, 2, 3
)
SELECT food_category, year, count(*) AS n_regions, min(avg_price) AS min_price, max(avg_price) AS max_price,
       CASE WHEN min(avg_price) > 0 THEN
           (CASE WHEN (CAST(min(avg_price) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((max(avg_price) - min(avg_price)) * 100 AS HUGEINT) * 10000) * sign(CAST(min(avg_price) * 100 AS HUGEINT)) * ((2 * abs(CAST((max(avg_price) - min(avg_price)) * 100 AS HUGEINT) * 10000) + abs(CAST(min(avg_price) * 100 AS HUGEINT))) // (2 * abs(CAST(min(avg_price) * 100 AS HUGEINT)))) END) / 100.0
       END AS spread_pct,
       arg_min(region_code, (avg_price, region_code)) AS cheapest_region
FROM r WHERE region_code IS NOT NULL AND avg_price IS NOT NULL GROUP BY food_category, year
