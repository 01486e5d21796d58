-- What code_repair_suggestions returns, in plain SQL over the source tables registered as views under their own names.
WITH w AS (
    SELECT 'food_prices' AS source, 'region' AS kind, region_code AS written_code, count(DISTINCT price_id) AS n_records
    FROM food_prices WHERE region_code NOT IN (SELECT region_code FROM price_regions) GROUP BY ALL
    UNION ALL
    SELECT 'regional_payroll', 'region', region_code, count(DISTINCT report_id)
    FROM regional_payroll WHERE region_code NOT IN (SELECT region_code FROM price_regions) GROUP BY ALL
    UNION ALL
    SELECT 'payroll', 'industry', industry_branch_code, count(DISTINCT payroll_id)
    FROM payroll WHERE industry_branch_code NOT IN (SELECT code FROM industry_branches) GROUP BY ALL
),
k AS (SELECT 'region' AS kind, region_code AS code FROM price_regions UNION ALL SELECT 'industry', code FROM industry_branches),
d AS (
    SELECT w.source, w.written_code, w.n_records, k.code,
           levenshtein(lower(regexp_replace(w.written_code, '^\s+|\s+$', '', 'g')), lower(trim(k.code))) AS distance
    FROM w JOIN k USING (kind)
),
c AS (
    SELECT source, written_code, code, distance FROM d WHERE distance <= 1 AND distance < length(trim(code))
    QUALIFY distance = min(distance) OVER (PARTITION BY source, written_code)
)
SELECT w.source, w.written_code, CASE WHEN count(c.code) = 1 THEN min(c.code) END AS suggested_code,
       CAST(min(c.distance) AS INTEGER) AS distance, count(c.code) AS n_candidates, w.n_records
FROM w LEFT JOIN c ON c.source = w.source AND c.written_code = w.written_code
GROUP BY w.source, w.written_code, w.n_records
