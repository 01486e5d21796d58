-- What price_quote_dedup returns, in plain SQL over the source tables registered as views under their own names.
SELECT category_code, region_code, date_from, value, min(price_id) AS price_id,
       min(reported_at) AS first_reported_at, count(*) AS copies
FROM food_prices GROUP BY category_code, region_code, date_from, value
