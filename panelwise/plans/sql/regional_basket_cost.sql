-- What regional_basket_cost returns, in plain SQL over the source tables registered as views under their own names.
WITH years AS (
    SELECT DISTINCT CAST(year(date_from) AS INTEGER) AS year_id FROM food_prices
    INTERSECT
    SELECT DISTINCT payroll_year FROM payroll
),
price_cells AS (
    SELECT c.name AS food_category, CAST(year(p.date_from) AS INTEGER) AS year_id,
           CAST(sum(p.value) * 100 AS HUGEINT) AS s, count(p.value) AS n
    FROM food_prices p JOIN food_categories c ON p.category_code = c.code
    WHERE CAST(year(p.date_from) AS INTEGER) IN (SELECT year_id FROM years)
    GROUP BY 1, 2
),
packages AS (
    SELECT food_category, price_volume, price_unit FROM (
        SELECT name AS food_category, price_value AS price_volume, price_unit,
               row_number() OVER (PARTITION BY name ORDER BY price_value, price_unit NULLS FIRST) AS rn
        FROM food_categories) WHERE rn = 1
),
P AS (
    SELECT pc.food_category, k.price_volume, k.price_unit,
           CAST(CAST((CASE WHEN (pc.n) = 0 THEN NULL ELSE sign(pc.s) * ((2 * abs(pc.s) + (pc.n)) // (2 * (pc.n))) END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price,
           pc.year_id
    FROM price_cells pc JOIN packages k ON pc.food_category = k.food_category
),
wage_cells AS (
    SELECT i.name AS industry, p.payroll_year AS year_id,
           CAST(sum(p.value) * 100 AS HUGEINT) AS s, count(p.value) AS n
    FROM payroll p JOIN industry_branches i ON p.industry_branch_code = i.code
    WHERE p.value_type_code = 5958 AND p.calculation_code = 100
      AND p.payroll_year IN (SELECT year_id FROM years)
    GROUP BY 1, 2
),
W AS (
    SELECT industry, year_id, CAST((CASE WHEN (100 * n) = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + (100 * n)) // (2 * (100 * n))) END) AS DECIMAL(18,0)) AS avg_wages
    FROM wage_cells
),
primary_panel AS (
    SELECT food_category, price_volume, price_unit, avg_price, year_id,
           CAST(NULL AS VARCHAR) AS industry, CAST(NULL AS DECIMAL(18,0)) AS avg_wages FROM P
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, year_id, industry, avg_wages FROM W
),
bounds AS (SELECT min(year_id) AS first_year, max(year_id) AS last_year FROM primary_panel),
basket AS (
    SELECT food_category FROM P WHERE avg_price IS NOT NULL GROUP BY food_category
    HAVING count(DISTINCT year_id) = (SELECT count(*) FROM years)
),
sums AS (
    SELECT year_id, count(*) AS n_items, sum(avg_price) AS cost FROM P
    WHERE food_category IN (SELECT food_category FROM basket) GROUP BY year_id
),
basket_cost AS (
    SELECT y.year_id, coalesce(s.n_items, 0) AS n_items, CAST(s.cost AS DECIMAL(20,2)) AS basket_cost,
           (CASE WHEN ((SELECT CAST(cost * 100 AS HUGEINT) FROM sums WHERE year_id = (SELECT min(year_id) FROM years))) = 0 THEN NULL ELSE sign(CAST(s.cost * 100 AS HUGEINT) * 10000) * sign((SELECT CAST(cost * 100 AS HUGEINT) FROM sums WHERE year_id = (SELECT min(year_id) FROM years))) * ((2 * abs(CAST(s.cost * 100 AS HUGEINT) * 10000) + abs((SELECT CAST(cost * 100 AS HUGEINT) FROM sums WHERE year_id = (SELECT min(year_id) FROM years)))) // (2 * abs((SELECT CAST(cost * 100 AS HUGEINT) FROM sums WHERE year_id = (SELECT min(year_id) FROM years))))) END) / 100.0
               AS basket_index
    FROM years y LEFT JOIN sums s ON y.year_id = s.year_id
),
regional AS (
    SELECT p.region_code, c.name AS food_category, CAST(year(p.date_from) AS INTEGER) AS year_id,
           CAST(CAST((CASE WHEN (count(p.value)) = 0 THEN NULL ELSE sign(CAST(sum(p.value) * 100 AS HUGEINT)) * ((2 * abs(CAST(sum(p.value) * 100 AS HUGEINT)) + (count(p.value))) // (2 * (count(p.value)))) END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price
    FROM food_prices p JOIN food_categories c ON p.category_code = c.code GROUP BY 1, 2, 3
),
rc AS (
    SELECT region_code, year_id, count(*) AS n_items, sum(avg_price) AS cost FROM regional
    WHERE region_code IS NOT NULL AND avg_price IS NOT NULL
      AND year_id IN (SELECT year_id FROM years) AND food_category IN (SELECT food_category FROM basket)
    GROUP BY 1, 2
    HAVING count(*) = (SELECT count(*) FROM basket)
)
SELECT rc.region_code, r.name AS region_name, rc.year_id, rc.n_items, CAST(rc.cost AS DECIMAL(20,2)) AS basket_cost,
       (CASE WHEN (CAST(b.basket_cost * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(rc.cost * 100 AS HUGEINT) * 10000) * sign(CAST(b.basket_cost * 100 AS HUGEINT)) * ((2 * abs(CAST(rc.cost * 100 AS HUGEINT) * 10000) + abs(CAST(b.basket_cost * 100 AS HUGEINT))) // (2 * abs(CAST(b.basket_cost * 100 AS HUGEINT)))) END) / 100.0 AS relative_pct
FROM rc JOIN basket_cost b ON rc.year_id = b.year_id LEFT JOIN price_regions r ON rc.region_code = r.region_code
