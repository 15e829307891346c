WITH cars AS (SELECT DISTINCT * FROM ${landed_results}),
steps AS (
    SELECT *, lag(delivery) OVER (PARTITION BY ${session} ORDER BY delivery) AS previous_delivery
    FROM (SELECT DISTINCT ${session}, delivery FROM cars) QUALIFY previous_delivery IS NOT NULL),
newer AS (SELECT * FROM steps JOIN cars USING (${session}, delivery)),
older AS (
    SELECT * FROM steps
    JOIN (SELECT * RENAME (delivery AS previous_delivery) FROM cars) c USING (${session}, previous_delivery))
SELECT ${session}, delivery, previous_delivery, drivernumber,
       CASE WHEN o.landed_at IS NULL THEN 'added' WHEN n.landed_at IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.driverid AS old_driverid, n.driverid AS new_driverid, o.position AS old_position, n.position AS new_position,
       o.gridposition AS old_gridposition, n.gridposition AS new_gridposition,
       o.points AS old_points, n.points AS new_points, o.status AS old_status, n.status AS new_status
FROM newer n FULL JOIN older o USING (${session}, delivery, previous_delivery, drivernumber)
WHERE change <> 'changed' OR (o.driverid, o.position, o.gridposition, o.points, o.status)
    IS DISTINCT FROM (n.driverid, n.position, n.gridposition, n.points, n.status)
