-- What report_bursts_stream returns once all reports have arrived, in plain SQL over the source tables.
WITH r AS (
    SELECT DISTINCT report_id, region_code, reported_at,
           reported_at >= make_timestamp(CAST(payroll_year AS BIGINT) + 1, 5, 1, 0, 0, 0) AS late
    FROM regional_payroll
),
s AS (
    SELECT *, coalesce(reported_at >= lag(reported_at) OVER w + INTERVAL 7 DAY, true) AS starts
    FROM r WINDOW w AS (PARTITION BY region_code, late ORDER BY reported_at, report_id)
),
b AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY region_code, late ORDER BY reported_at, report_id) AS burst FROM s
)
SELECT region_code, late, min(reported_at) AS first_at, max(reported_at) AS last_at, count(*) AS n_reports
FROM b GROUP BY region_code, late, burst
