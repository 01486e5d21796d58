-- What late_wage_effect returns, in plain SQL over the source tables registered as views under their own names.
WITH r AS (
    SELECT i.name AS industry, p.payroll_year AS year, p.value,
           p.reported_at >= make_timestamp(CAST(p.payroll_year AS BIGINT) + 1, 5, 1, 0, 0, 0) AS late
    FROM payroll p JOIN industry_branches i ON p.industry_branch_code = i.code
    WHERE p.value_type_code = 5958 AND p.calculation_code = 100
),
a AS (
    SELECT industry, year, count(value) AS n_reports, count(value) FILTER (WHERE late) AS n_late,
           CAST(sum(value) * 100 AS HUGEINT) AS s, CAST(sum(value) FILTER (WHERE NOT late) * 100 AS HUGEINT) AS s_on
    FROM r GROUP BY 1, 2
),
m AS (
    SELECT industry, year, n_reports, n_late,
           CASE WHEN n_reports > 0 THEN sign(s) * ((2 * abs(s) + 100 * n_reports) // (200 * n_reports)) END AS mean_all,
           CASE WHEN n_reports > n_late
                THEN sign(s_on) * ((2 * abs(s_on) + 100 * (n_reports - n_late)) // (200 * (n_reports - n_late))) END AS mean_on_time
    FROM a
)
SELECT industry, year, n_reports, n_late, CAST(mean_all AS DECIMAL(18,0)) AS mean_all,
       CAST(mean_on_time AS DECIMAL(18,0)) AS mean_on_time, CAST(mean_all - mean_on_time AS DECIMAL(18,0)) AS shift
FROM m
