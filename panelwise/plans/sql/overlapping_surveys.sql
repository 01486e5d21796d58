-- What overlapping_surveys returns, in plain SQL over the source tables registered as views under their own names.
WITH q AS (
    SELECT DISTINCT price_id, category_code, region_code, CAST(date_from AS DATE) AS a, CAST(date_to AS DATE) AS b, value
    FROM food_prices WHERE category_code IS NOT NULL AND date_to >= date_from
)
SELECT x.price_id, count(*) AS n_overlaps, min(y.value) AS lowest_value, max(y.value) AS highest_value
FROM q x JOIN q y ON x.category_code = y.category_code AND x.region_code IS NOT DISTINCT FROM y.region_code
                 AND x.price_id <> y.price_id AND x.a <= y.b AND y.a <= x.b
GROUP BY x.price_id
