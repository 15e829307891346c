WITH cars AS (SELECT * FROM ${first_cars})
SELECT teamid, a.driverid AS driver_a, b.driverid AS driver_b, count(*) AS races,
       count(*) FILTER (a.position >= 1 AND b.position >= 1 AND a.position < b.position) AS a_ahead,
       count(*) FILTER (a.position >= 1 AND b.position >= 1 AND b.position < a.position) AS b_ahead,
       count(*) FILTER (a.gridposition >= 1 AND b.gridposition >= 1
           AND a.gridposition < b.gridposition) AS a_started_ahead,
       count(*) FILTER (a.gridposition >= 1 AND b.gridposition >= 1
           AND b.gridposition < a.gridposition) AS b_started_ahead,
       coalesce(sum(a.points), 0) AS a_points, coalesce(sum(b.points), 0) AS b_points
FROM cars a JOIN cars b USING (${session}, teamid)
WHERE a.driverid < b.driverid
GROUP BY ALL
