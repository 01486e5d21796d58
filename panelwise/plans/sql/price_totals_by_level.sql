-- What price_totals_by_level returns, in plain SQL over the source tables registered as views under their own names.
WITH q AS (
    SELECT p.region_code, c.name AS food_category, CAST(year(p.date_from) AS INTEGER) AS year, CAST(p.value * 100 AS HUGEINT) AS cents
    FROM food_prices p JOIN food_categories c ON p.category_code = c.code WHERE p.value IS NOT NULL
),
t AS (
    SELECT grouping(region_code) = 1 AS all_regions, grouping(food_category) = 1 AS all_categories, grouping(year) = 1 AS all_years,
           region_code, food_category, year, count(*) AS n, sum(cents) AS s
    FROM q GROUP BY CUBE (region_code, food_category, year)
)
SELECT all_regions, all_categories, all_years, region_code, food_category, year, n AS n_quotes,
       CAST(s AS DECIMAL(36,0)) / 100 AS total_value, CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_price
FROM t WHERE n > 0
