WITH cars AS (SELECT *, count(*) AS copies FROM raw_results GROUP BY ALL),
fields AS (
    SELECT cars.*, s.session_name,
           count(DISTINCT drivernumber) OVER (PARTITION BY ${session}, delivery) AS field,
           count(DISTINCT drivernumber) OVER (PARTITION BY ${session}, delivery, driverid) AS seats
    FROM cars LEFT JOIN session_schedule s USING (${session}))
SELECT ${session}, delivery, drivernumber, driverid,
       concat_ws(',',
           if(session_name IS NULL, 'unscheduled', NULL),
           if(driverid IS NULL OR trim(driverid, ' ') = '', 'no_driver', NULL),
           if(trim(driverid, ' ') <> '' AND seats > 1, 'driver_twice', NULL),
           if(isnan(position) OR isnan(gridposition) OR isnan(points), 'nan', NULL),
           if(NOT isnan(position) AND (position < 1 OR position > field), 'bad_position', NULL),
           if(NOT isnan(gridposition) AND (gridposition < 0 OR gridposition > field), 'bad_grid', NULL),
           if(points < 0, 'negative_points', NULL)) AS reasons,
       copies
FROM fields
WHERE reasons <> ''
