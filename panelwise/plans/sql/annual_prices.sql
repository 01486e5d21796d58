-- What annual_prices returns, in plain SQL over the source tables registered as views under their own names.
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
bounds AS (SELECT min(year_id) AS first_year, max(year_id) AS last_year FROM primary_panel)
SELECT food_category, price_volume, price_unit, avg_price, year_id FROM P
