-- What regional_purchasing_power returns, in plain SQL over the source tables registered as views under their own names.
WITH w AS (
    SELECT region_code, payroll_year AS year, CAST(sum(value) * 100 AS HUGEINT) AS s, count(value) AS n
    FROM regional_payroll WHERE value_type_code = 5958 AND calculation_code = 100
    GROUP BY 1, 2 HAVING count(value) > 0
),
p AS (
    SELECT q.region_code, c.name AS food_category, CAST(year(q.date_from) AS INTEGER) AS year,
           CAST(sum(q.value) * 100 AS HUGEINT) AS s, count(q.value) AS n
    FROM food_prices q JOIN food_categories c ON q.category_code = c.code
    GROUP BY 1, 2, 3 HAVING count(q.value) > 0
),
m AS (
    SELECT r.region_code, r.name AS region_name, p.food_category, p.year,
           sign(w.s) * ((2 * abs(w.s) + 100 * w.n) // (200 * w.n)) AS wage,
           sign(p.s) * ((2 * abs(p.s) + p.n) // (2 * p.n)) AS cents
    FROM price_regions r JOIN w ON w.region_code = r.region_code
    JOIN p ON p.region_code = r.region_code AND p.year = w.year
)
SELECT region_code, region_name, food_category, year, CAST(wage AS DECIMAL(18,0)) AS avg_wage,
       CAST(CAST(cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price,
       CASE WHEN cents > 0 THEN CAST((2 * wage * 10000 + cents) // (2 * cents) AS DOUBLE) / 100 END AS units_per_wage
FROM m
