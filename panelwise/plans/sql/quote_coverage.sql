-- What quote_coverage returns, in plain SQL over the source tables registered as views under their own names.
SELECT c.name AS food_category, CAST(year(p.date_from) AS INTEGER) AS year, count(*) AS n_rows,
       count(DISTINCT p.date_from) AS weeks, count(DISTINCT p.region_code) AS regions,
       count(DISTINCT CASE WHEN p.region_code IS NULL THEN p.date_from END) AS national_weeks,
       count(*) - count(p.value) AS null_values
FROM food_prices p JOIN food_categories c ON p.category_code = c.code GROUP BY 1, 2
