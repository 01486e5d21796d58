-- What price_quote_ingest returns, in plain SQL over the source tables registered as views under their own names.
SELECT DISTINCT price_id, value, category_code, date_from, date_to, region_code, reported_at,
       CAST(year(date_from) AS INTEGER) AS year
FROM food_prices
WHERE value > 0 AND category_code IN (SELECT code FROM food_categories)
  AND NOT coalesce(date_to < date_from, false)
