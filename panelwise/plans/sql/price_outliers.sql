-- What price_outliers returns, in plain SQL over the source tables registered as views under their own names.
WITH q AS (
    SELECT p.price_id, c.name AS food_category, CAST(year(p.date_from) AS INTEGER) AS year, p.value
    FROM food_prices p JOIN food_categories c ON p.category_code = c.code
),
m AS (SELECT food_category, year, median(CAST(value AS DECIMAL(18,3))) AS m FROM q WHERE value IS NOT NULL
      GROUP BY 1, 2),
d AS (SELECT q.*, m.m, abs(q.value - m.m) AS d FROM q JOIN m USING (food_category, year) WHERE q.value IS NOT NULL),
mad AS (SELECT food_category, year, median(CAST(d AS DECIMAL(18,4))) AS mad FROM d GROUP BY 1, 2)
SELECT DISTINCT d.price_id, d.food_category, d.year, d.value, CAST(d.m AS DOUBLE) AS median_value,
       round(CAST(d.d AS DECIMAL(38,6)) / mad.mad, 2) AS score
FROM d JOIN mad USING (food_category, year)
WHERE mad.mad > 0 AND d.d > 10 * mad.mad
