-- What panel_vintages returns, in plain SQL over the source tables registered as views under their own names.
-- Vintage 9999 stands for the whole tables.
WITH whole_years AS (
    SELECT DISTINCT CAST(year(date_from) AS INTEGER) AS year_id FROM food_prices
    INTERSECT
    SELECT DISTINCT payroll_year FROM payroll
),
vintages AS (
    SELECT year_id AS vintage, make_timestamp(year_id + 1, 5, 1, 0, 0, 0) AS closed FROM whole_years
    UNION ALL SELECT 9999, NULL
),
quotes AS (
    SELECT v.vintage, CAST(year(p.date_from) AS INTEGER) AS year_id, p.category_code, p.value
    FROM food_prices p JOIN vintages v ON v.closed IS NULL OR p.reported_at < v.closed
),
reports AS (
    SELECT v.vintage, p.payroll_year AS year_id, p.industry_branch_code, p.value, p.value_type_code, p.calculation_code
    FROM payroll p JOIN vintages v ON v.closed IS NULL OR p.reported_at < v.closed
),
years AS (SELECT DISTINCT vintage, year_id FROM quotes INTERSECT SELECT DISTINCT vintage, year_id FROM reports),
P AS (
    SELECT vintage, name, year_id, sign(s) * ((2 * abs(s) + n) // (2 * n)) AS m FROM (
        SELECT q.vintage, c.name, q.year_id, CAST(sum(q.value) * 100 AS HUGEINT) AS s, count(q.value) AS n
        FROM quotes q JOIN food_categories c ON q.category_code = c.code JOIN years USING (vintage, year_id)
        GROUP BY ALL) WHERE n > 0
),
W AS (
    SELECT vintage, name, year_id, sign(s) * ((2 * abs(s) + 100 * n) // (200 * n)) AS m FROM (
        SELECT r.vintage, i.name, r.year_id, CAST(sum(r.value) * 100 AS HUGEINT) AS s, count(r.value) AS n
        FROM reports r JOIN industry_branches i ON r.industry_branch_code = i.code JOIN years USING (vintage, year_id)
        WHERE r.value_type_code = 5958 AND r.calculation_code = 100
        GROUP BY ALL) WHERE n > 0
),
ratios AS (
    SELECT kind, a.vintage, a.year_id, (2 * CAST(a.m AS HUGEINT) * 1000000000000 + b.m) // (2 * b.m) AS r
    FROM (SELECT 'price' AS kind, * FROM P UNION ALL SELECT 'wage', * FROM W) a
    JOIN (SELECT 'price' AS kind, * FROM P UNION ALL SELECT 'wage', * FROM W) b USING (kind, vintage, name)
    WHERE a.year_id = b.year_id + 1 AND b.m > 0 AND a.m > b.m
),
indices AS (
    SELECT kind, vintage, year_id, ((2 * sum(r) + count(*) * 1000000000) // (2 * count(*) * 1000000000)) / 10.0 AS pct
    FROM ratios GROUP BY ALL
),
gaps AS (
    SELECT w.vintage, w.year_id, w.pct AS wage_index_pct, p.pct AS price_index_pct, round(p.pct - w.pct, 1) AS gap_pp
    FROM indices w JOIN indices p USING (vintage, year_id)
    WHERE w.kind = 'wage' AND p.kind = 'price'
)
SELECT g.vintage, g.year_id, g.wage_index_pct, g.price_index_pct, g.gap_pp, f.gap_pp AS final_gap_pp,
       round(f.gap_pp - g.gap_pp, 1) AS revision_pp
FROM gaps g LEFT JOIN gaps f ON f.vintage = 9999 AND f.year_id = g.year_id
WHERE g.vintage <> 9999
