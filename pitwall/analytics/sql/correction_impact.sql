WITH cars AS (
    SELECT DISTINCT *, delivery = min(delivery) OVER copies AS is_first,
           delivery = max(delivery) OVER copies AS is_final
    FROM ${landed_results} WHERE mode_code IN ('R', 'S')
    WINDOW copies AS (PARTITION BY ${session})),
totals AS (
    SELECT series_id, season, driverid,
           round(coalesce(sum(points) FILTER (is_first), 0), 3) + 0 AS first_points,
           round(coalesce(sum(points) FILTER (is_final), 0), 3) + 0 AS final_points
    FROM cars WHERE driverid IS NOT NULL AND (is_first OR is_final) GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY series_id, season ORDER BY first_points DESC)::INT AS first_standing,
       rank() OVER (PARTITION BY series_id, season ORDER BY final_points DESC)::INT AS final_standing,
       first_standing - final_standing AS places_gained
FROM totals
