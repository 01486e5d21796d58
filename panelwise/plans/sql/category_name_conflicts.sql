-- What category_name_conflicts returns, in plain SQL over the source tables registered as views under their own names.
WITH c AS (SELECT *, lower(trim(nfc_normalize(name))) AS norm_name FROM food_categories)
SELECT norm_name, list_sort(list(code)) AS codes, list_sort(list(DISTINCT name)) AS names,
       count(DISTINCT (price_value, price_unit)) AS packages
FROM c GROUP BY norm_name HAVING count(*) >= 2
