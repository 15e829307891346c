WITH offered AS (SELECT * FROM ${newest_results} WHERE season = 2025),
builds AS (
    SELECT 2001 AS first_year, 2025 AS last_year, * FROM ${stored_results}
    UNION ALL BY NAME
    SELECT 2025 AS first_year, 2025 AS last_year, * FROM ${merged}),
totals AS (
    SELECT first_year, count(DISTINCT [driverid]) AS drivers, count(*) AS sessions_sum, sum(points) AS points_sum
    FROM builds GROUP BY ALL),
calendar AS (
    SELECT DISTINCT first_year, year AS year_ref, date::DATE AS date_ref FROM builds
    WHERE date IS NOT NULL AND year BETWEEN first_year AND last_year)
SELECT year_ref, date_ref, drivers, sessions_sum, points_sum
FROM calendar JOIN totals USING (first_year)
QUALIFY first_year = max(first_year) OVER (PARTITION BY year_ref)
