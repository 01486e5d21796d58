-- What latest_quote_per_cell returns, in plain SQL over the source tables registered as views under their own names.
SELECT category_code, region_code, date_from,
       max_by({'p': price_id, 'v': value}, (reported_at, price_id)).p AS price_id,
       max_by({'p': price_id, 'v': value}, (reported_at, price_id)).v AS value,
       max(reported_at) AS reported_at, count(DISTINCT price_id) AS n_versions
FROM food_prices WHERE category_code IS NOT NULL GROUP BY category_code, region_code, date_from
