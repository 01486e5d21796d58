-- What unmatched_codes_report returns, in plain SQL over the source tables registered as views under their own names.
SELECT 'food_prices' AS source, CAST(category_code AS VARCHAR) AS code, count(*) AS row_count
FROM food_prices WHERE category_code IS NULL OR category_code NOT IN (SELECT code FROM food_categories)
GROUP BY category_code
UNION ALL
SELECT 'payroll', industry_branch_code, count(*)
FROM payroll WHERE industry_branch_code IS NULL
   OR industry_branch_code NOT IN (SELECT code FROM industry_branches)
GROUP BY industry_branch_code
