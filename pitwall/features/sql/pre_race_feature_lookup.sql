SELECT e.series_id, e.season, e.roundnumber, e.drivernumber, e.driverid,
       max(h.date)::DATE AS feature_date,
       count(h.date) AS total_sessions,
       count(*) FILTER (h.position = 1) AS total_victories,
       count(*) FILTER (h.position <= 3) AS total_podiums,
       sum(h.points) AS total_points,
       round(avg(h.position)) + 0 AS avg_finished_position,
       round(avg(100 * (h.gridposition - h.position))) / 100 + 0 AS avg_overtakes
FROM (SELECT DISTINCT * FROM ${newest_results} WHERE mode_code = 'R' AND date IS NOT NULL) e
LEFT JOIN ${stored_results} h ON h.driverid = e.driverid AND h.date::DATE < e.date::DATE
GROUP BY ALL
