-- What wages_without_gaps returns, in plain SQL over the source tables registered as views under their own names.
WITH s AS (
    SELECT i.name AS industry, p.payroll_year * 4 + p.payroll_quarter - 1 AS step, CAST(sum(p.value) * 100 AS HUGEINT) AS s, count(p.value) AS n
    FROM payroll p JOIN industry_branches i ON p.industry_branch_code = i.code
    WHERE p.value_type_code = 5958 AND p.calculation_code = 100 AND p.payroll_quarter BETWEEN 1 AND 4
    GROUP BY 1, 2
),
k AS (SELECT industry, step, sign(s) * ((2 * abs(s) + 100 * n) // (200 * n)) AS wage FROM s WHERE n > 0),
e AS (SELECT industry, unnest(range(min(step), max(step) + 1)) AS step FROM k GROUP BY industry),
f AS (
    SELECT e.industry, e.step, max(b.step) AS before_at, min(a.step) AS after_at
    FROM e JOIN k b ON b.industry = e.industry AND b.step <= e.step JOIN k a ON a.industry = e.industry AND a.step >= e.step
    GROUP BY e.industry, e.step
),
l AS (
    SELECT f.industry, f.step, f.before_at < f.step AS filled, greatest(f.after_at - f.before_at, 1) AS width,
           b.wage * greatest(f.after_at - f.before_at, 1) + (a.wage - b.wage) * (f.step - f.before_at) AS total
    FROM f JOIN k b ON b.industry = f.industry AND b.step = f.before_at JOIN k a ON a.industry = f.industry AND a.step = f.after_at
)
SELECT industry, CAST(step // 4 AS INTEGER) AS year, CAST(step % 4 + 1 AS INTEGER) AS quarter,
       CAST(sign(total) * ((2 * abs(total) + width) // (2 * width)) AS DECIMAL(18,0)) AS avg_wages, filled
FROM l
