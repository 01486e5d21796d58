-- What gdp_growth_regression returns, in plain SQL over the source tables registered as views under their own names.
WITH years AS (
    SELECT DISTINCT CAST(year(date_from) AS INTEGER) AS year_id FROM food_prices
    INTERSECT
    SELECT DISTINCT payroll_year FROM payroll
),
price_cells AS (
    SELECT c.name AS food_category, CAST(year(p.date_from) AS INTEGER) AS year_id,
           CAST(sum(p.value) * 100 AS HUGEINT) AS s, count(p.value) AS n
    FROM food_prices p JOIN food_categories c ON p.category_code = c.code
    WHERE CAST(year(p.date_from) AS INTEGER) IN (SELECT year_id FROM years)
    GROUP BY 1, 2
),
packages AS (
    SELECT food_category, price_volume, price_unit FROM (
        SELECT name AS food_category, price_value AS price_volume, price_unit,
               row_number() OVER (PARTITION BY name ORDER BY price_value, price_unit NULLS FIRST) AS rn
        FROM food_categories) WHERE rn = 1
),
P AS (
    SELECT pc.food_category, k.price_volume, k.price_unit,
           CAST(CAST((CASE WHEN (pc.n) = 0 THEN NULL ELSE sign(pc.s) * ((2 * abs(pc.s) + (pc.n)) // (2 * (pc.n))) END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price,
           pc.year_id
    FROM price_cells pc JOIN packages k ON pc.food_category = k.food_category
),
wage_cells AS (
    SELECT i.name AS industry, p.payroll_year AS year_id,
           CAST(sum(p.value) * 100 AS HUGEINT) AS s, count(p.value) AS n
    FROM payroll p JOIN industry_branches i ON p.industry_branch_code = i.code
    WHERE p.value_type_code = 5958 AND p.calculation_code = 100
      AND p.payroll_year IN (SELECT year_id FROM years)
    GROUP BY 1, 2
),
W AS (
    SELECT industry, year_id, CAST((CASE WHEN (100 * n) = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + (100 * n)) // (2 * (100 * n))) END) AS DECIMAL(18,0)) AS avg_wages
    FROM wage_cells
),
primary_panel AS (
    SELECT food_category, price_volume, price_unit, avg_price, year_id,
           CAST(NULL AS VARCHAR) AS industry, CAST(NULL AS DECIMAL(18,0)) AS avg_wages FROM P
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, year_id, industry, avg_wages FROM W
),
bounds AS (SELECT min(year_id) AS first_year, max(year_id) AS last_year FROM primary_panel),
wage_pairs AS (
    SELECT a.industry, a.year_id, a.avg_wages, b.year_id AS prev_year_id, b.avg_wages AS prev_avg_wages
    FROM W a JOIN W b ON a.industry = b.industry AND a.year_id = b.year_id + 1
),
price_pairs AS (
    SELECT a.food_category, a.year_id, a.avg_price, b.year_id AS prev_year_id, b.avg_price AS prev_avg_price
    FROM P a JOIN P b ON a.food_category = b.food_category AND a.year_id = b.year_id + 1
),
wage_index AS (
    SELECT year_id, (CASE WHEN (count(r) * 1000000000) = 0 THEN NULL ELSE sign(sum(r)) * ((2 * abs(sum(r)) + (count(r) * 1000000000)) // (2 * (count(r) * 1000000000))) END) / 10.0 AS wage_index_pct
    FROM (SELECT year_id, (CASE WHEN (CAST(prev_avg_wages * 1 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(avg_wages * 1 AS HUGEINT) * CAST(1000000000000 AS HUGEINT)) * sign(CAST(prev_avg_wages * 1 AS HUGEINT)) * ((2 * abs(CAST(avg_wages * 1 AS HUGEINT) * CAST(1000000000000 AS HUGEINT)) + abs(CAST(prev_avg_wages * 1 AS HUGEINT))) // (2 * abs(CAST(prev_avg_wages * 1 AS HUGEINT)))) END) AS r FROM wage_pairs
          WHERE avg_wages IS NOT NULL AND prev_avg_wages IS NOT NULL AND prev_avg_wages <> 0
            AND avg_wages > prev_avg_wages AND prev_avg_wages > 0)
    GROUP BY year_id
),
price_index AS (
    SELECT year_id, (CASE WHEN (count(r) * 1000000000) = 0 THEN NULL ELSE sign(sum(r)) * ((2 * abs(sum(r)) + (count(r) * 1000000000)) // (2 * (count(r) * 1000000000))) END) / 10.0 AS price_index_pct
    FROM (SELECT year_id, (CASE WHEN (CAST(prev_avg_price * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(avg_price * 100 AS HUGEINT) * CAST(1000000000000 AS HUGEINT)) * sign(CAST(prev_avg_price * 100 AS HUGEINT)) * ((2 * abs(CAST(avg_price * 100 AS HUGEINT) * CAST(1000000000000 AS HUGEINT)) + abs(CAST(prev_avg_price * 100 AS HUGEINT))) // (2 * abs(CAST(prev_avg_price * 100 AS HUGEINT)))) END) AS r FROM price_pairs
          WHERE avg_price IS NOT NULL AND prev_avg_price IS NOT NULL AND prev_avg_price <> 0
            AND avg_price > prev_avg_price AND prev_avg_price > 0)
    GROUP BY year_id
),
gdp_levels AS (
    SELECT country, year, max(gdp) AS gdp FROM economies
    WHERE gdp IS NOT NULL AND starts_with(country, 'Czech') GROUP BY 1, 2
),
gdp_index AS (
    SELECT a.country, a.year,
           (CASE WHEN (CAST(b.gdp * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(a.gdp * 100 AS HUGEINT) * 1000) * sign(CAST(b.gdp * 100 AS HUGEINT)) * ((2 * abs(CAST(a.gdp * 100 AS HUGEINT) * 1000) + abs(CAST(b.gdp * 100 AS HUGEINT))) // (2 * abs(CAST(b.gdp * 100 AS HUGEINT)))) END) / 10.0 AS gdp_index_pct
    FROM gdp_levels a JOIN gdp_levels b ON a.country = b.country AND a.year = b.year + 1
),
pts AS (
    SELECT 0 AS lag, round(w.wage_index_pct - 100, 1) AS wy, round(p.price_index_pct - 100, 1) AS py,
           round(g.gdp_index_pct - 100, 1) AS x
    FROM wage_index w JOIN price_index p ON w.year_id = p.year_id JOIN gdp_index g ON w.year_id = g.year + 0
    UNION ALL
    SELECT 1 AS lag, round(w.wage_index_pct - 100, 1) AS wy, round(p.price_index_pct - 100, 1) AS py,
           round(g.gdp_index_pct - 100, 1) AS x
    FROM wage_index w JOIN price_index p ON w.year_id = p.year_id JOIN gdp_index g ON w.year_id = g.year + 1
),
series AS (
    SELECT lag, 'wages' AS series, x, wy AS y FROM pts UNION ALL SELECT lag, 'prices', x, py FROM pts
),
fits AS (
    SELECT lag, series, count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r2
    FROM series WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY lag, series
)
SELECT s.lag, s.series, coalesce(f.n, 0) AS n, f.slope, f.intercept, f.r2
FROM (VALUES (0, 'wages'), (0, 'prices'), (1, 'wages'), (1, 'prices')) AS s(lag, series) LEFT JOIN fits f ON s.lag = f.lag AND s.series = f.series
