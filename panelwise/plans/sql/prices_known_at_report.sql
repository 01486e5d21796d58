-- What prices_known_at_report returns, in plain SQL over the source tables registered as views under their own names.
WITH r AS (
    SELECT DISTINCT report_id, region_code, reported_at, value AS wage FROM regional_payroll
    WHERE value_type_code = 5958 AND calculation_code = 100 AND value IS NOT NULL
),
q AS (
    SELECT DISTINCT c.name AS food_category, p.region_code, p.date_from, p.reported_at, p.price_id, p.value
    FROM food_prices p JOIN food_categories c ON p.category_code = c.code
    WHERE p.value > 0 AND (c.name LIKE 'Mlék%' OR c.name LIKE 'Chléb%')
),
f AS (SELECT DISTINCT name AS food_category FROM food_categories WHERE name LIKE 'Mlék%' OR name LIKE 'Chléb%'),
k AS (
    SELECT r.report_id, f.food_category, r.wage, q.price_id, q.value AS price,
           row_number() OVER (PARTITION BY r.report_id, f.food_category
                              ORDER BY q.date_from DESC NULLS LAST, q.reported_at DESC, q.price_id DESC) AS place
    FROM r CROSS JOIN f
    LEFT JOIN q ON q.food_category = f.food_category AND q.region_code IS NOT DISTINCT FROM r.region_code
               AND q.reported_at <= r.reported_at
)
SELECT report_id, food_category, wage, price_id, price,
       CAST((2 * CAST(wage * 100 AS HUGEINT) * 100 + CAST(price * 100 AS HUGEINT)) // (2 * CAST(price * 100 AS HUGEINT)) AS DOUBLE)
       / 100 AS units_per_wage
FROM k WHERE place = 1
