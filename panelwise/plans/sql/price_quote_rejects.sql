-- What price_quote_rejects returns, in plain SQL over the source tables registered as views under their own names.
SELECT DISTINCT price_id,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN value <= 0 THEN 'non_positive_value'
            WHEN category_code IS NULL THEN 'missing_category'
            WHEN category_code NOT IN (SELECT code FROM food_categories) THEN 'unknown_category'
            WHEN date_to IS NOT NULL AND date_to < date_from THEN 'dates_reversed' END AS reason
FROM food_prices
WHERE value IS NULL OR value <= 0 OR category_code IS NULL
   OR category_code NOT IN (SELECT code FROM food_categories)
   OR (date_to IS NOT NULL AND date_to < date_from)
