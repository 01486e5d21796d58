-- What cleaned_panel_build returns, in plain SQL over the source tables registered as views under their own names.
WITH named AS (
    SELECT p.price_id, c.name, CAST(year(p.date_from) AS INTEGER) AS year_id, p.value
    FROM food_prices p JOIN food_categories c ON p.category_code = c.code
    WHERE p.value IS NOT NULL
),
medians AS (SELECT name, year_id, median(CAST(value AS DECIMAL(18,3))) AS m FROM named GROUP BY ALL),
distances AS (SELECT named.*, abs(value - m) AS d FROM named JOIN medians USING (name, year_id)),
spreads AS (SELECT name, year_id, median(CAST(d AS DECIMAL(18,4))) AS mad FROM distances GROUP BY ALL),
outliers AS (
    SELECT price_id FROM distances JOIN spreads USING (name, year_id) WHERE mad > 0 AND d > 10 * mad
),
quotes AS (
    SELECT 'raw' AS panel, category_code, CAST(year(date_from) AS INTEGER) AS year_id, value FROM food_prices
    UNION ALL
    SELECT 'clean', category_code, CAST(year(date_from) AS INTEGER), value FROM (
        SELECT DISTINCT * FROM food_prices
        WHERE value > 0 AND category_code IN (SELECT code FROM food_categories)
          AND NOT coalesce(date_to < date_from, false)
          AND price_id NOT IN (SELECT price_id FROM outliers))
),
reports AS (
    SELECT 'raw' AS panel, payroll_year AS year_id, industry_branch_code, value, value_type_code, calculation_code FROM payroll
    UNION ALL
    SELECT 'clean', payroll_year, industry_branch_code, value, value_type_code, calculation_code FROM (
        SELECT DISTINCT * FROM payroll
        WHERE value >= 0
          AND (industry_branch_code IS NULL OR industry_branch_code IN (SELECT code FROM industry_branches))
          AND NOT (value_type_code = 5958 AND unit_code <> 200) AND NOT (value_type_code = 316 AND unit_code <> 80403))
),
years AS (SELECT DISTINCT panel, year_id FROM quotes INTERSECT SELECT DISTINCT panel, year_id FROM reports),
sums AS (
    SELECT q.panel, c.name AS food_category, NULL AS industry, q.year_id, 1 AS unit,
           CAST(sum(q.value) * 100 AS HUGEINT) AS s, count(q.value) AS n
    FROM quotes q JOIN food_categories c ON q.category_code = c.code JOIN years USING (panel, year_id)
    GROUP BY ALL
    UNION ALL
    SELECT r.panel, NULL, i.name, r.year_id, 100, CAST(sum(r.value) * 100 AS HUGEINT), count(r.value)
    FROM reports r JOIN industry_branches i ON r.industry_branch_code = i.code JOIN years USING (panel, year_id)
    WHERE r.value_type_code = 5958 AND r.calculation_code = 100
    GROUP BY ALL
),
means AS (
    SELECT panel, food_category, industry, year_id,
           CASE WHEN n > 0 THEN unit * sign(s) * ((2 * abs(s) + unit * n) // (2 * unit * n)) END AS m
    FROM sums
),
pairs AS (
    SELECT food_category, industry, year_id, max(m) FILTER (panel = 'raw') AS raw, max(m) FILTER (panel = 'clean') AS clean
    FROM means GROUP BY ALL
)
SELECT food_category, industry, year_id, CAST(CAST(raw AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS raw_mean,
       CAST(CAST(clean AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS clean_mean,
       CASE WHEN raw <> 0 THEN sign(clean - raw) * sign(raw)
            * ((2 * abs(clean - raw) * 10000 + abs(raw)) // (2 * abs(raw))) / 100.0 END AS change_pct
FROM pairs
