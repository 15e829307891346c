WITH cars AS (
    SELECT ${session}, drivernumber, driverid, nullif(lower(trim(nfc_normalize(fullname), ' ')), '') AS name,
           coalesce(trim(driverid, ' '), '') = '' AS missing, count(*) AS copies
    FROM driver_results GROUP BY ALL),
matches AS (
    SELECT u.series_id, u.season, u.roundnumber, u.mode_code, u.drivernumber, k.driverid
    FROM cars u JOIN cars k USING (series_id, season)
    WHERE u.missing AND NOT k.missing AND if(u.name IS NULL, k.drivernumber = u.drivernumber, k.name = u.name)),
options AS (
    SELECT ${session}, drivernumber, count(DISTINCT driverid) AS n, min(driverid) AS found
    FROM matches ANTI JOIN cars USING (${session}, driverid) GROUP BY ALL)
SELECT ${session}, drivernumber, if(name IS NULL, 'number', 'name') AS matched_by, coalesce(n, 0) AS candidates,
       candidates = 1 AS repaired, if(repaired, found, driverid) AS driverid, if(repaired, copies, 0) AS rows_changed
FROM cars LEFT JOIN options USING (${session}, drivernumber)
WHERE missing
