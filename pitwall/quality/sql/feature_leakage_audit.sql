WITH careers AS (SELECT min(date)::DATE AS debut, max(date)::DATE AS farewell FROM driver_results GROUP BY driverid)
SELECT date_ref,
       (SELECT count(*) FROM careers WHERE debut > date_ref) AS drivers_before_debut,
       (SELECT count(*) FROM careers WHERE farewell > date_ref) AS drivers_with_future,
       count(r.date) AS future_sessions,
       count(*) FILTER (position = 1) AS future_victories,
       coalesce(sum(points), 0) AS future_points
FROM ${snapshot_days} c LEFT JOIN ${stored_results} r ON r.date::DATE > c.date_ref
GROUP BY date_ref
