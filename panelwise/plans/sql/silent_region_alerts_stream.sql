-- What silent_region_alerts_stream returns once all quotes have arrived, in plain SQL over the source tables.
WITH n AS (
    SELECT region_code, reported_at AS last_report_at, reported_at + INTERVAL 28 DAY AS alert_at,
           lead(reported_at) OVER (PARTITION BY region_code ORDER BY reported_at) AS next_at,
           max(reported_at) OVER () AS newest
    FROM food_prices
)
SELECT region_code, last_report_at, alert_at FROM n WHERE coalesce(next_at, newest) > alert_at
