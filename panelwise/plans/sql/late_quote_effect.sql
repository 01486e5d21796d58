-- What late_quote_effect returns, in plain SQL over the source tables registered as views under their own names.
WITH q AS (
    SELECT c.name AS food_category, CAST(year(p.date_from) AS INTEGER) AS year, p.value,
           p.reported_at >= make_timestamp(CAST(year(p.date_from) AS BIGINT) + 1, 2, 1, 0, 0, 0) AS late
    FROM food_prices p JOIN food_categories c ON p.category_code = c.code
),
a AS (
    SELECT food_category, year, count(value) AS n_all, count(value) FILTER (WHERE late) AS n_late,
           CAST(sum(value) * 100 AS HUGEINT) AS s_all, count(value) FILTER (WHERE NOT late) AS n_on,
           CAST(sum(value) FILTER (WHERE NOT late) * 100 AS HUGEINT) AS s_on
    FROM q GROUP BY 1, 2
),
m AS (
    SELECT food_category, year, n_all, n_late,
           CAST(CAST((CASE WHEN (n_all) = 0 THEN NULL ELSE sign(s_all) * ((2 * abs(s_all) + (n_all)) // (2 * (n_all))) END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS mean_all,
           CAST(CAST((CASE WHEN (n_on) = 0 THEN NULL ELSE sign(s_on) * ((2 * abs(s_on) + (n_on)) // (2 * (n_on))) END) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS mean_on_time
    FROM a
)
SELECT food_category, year, n_all AS n_quotes, n_late, mean_all, mean_on_time,
       CAST(mean_all - mean_on_time AS DECIMAL(18,2)) AS shift FROM m
