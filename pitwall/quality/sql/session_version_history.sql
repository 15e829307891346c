WITH versions AS (
    SELECT ${session}, delivery, min(landed_at) AS valid_from, count(DISTINCT drivernumber) AS cars,
           list_sort(list(DISTINCT struct_pack(
               drivernumber, driverid, fullname, teamid, teamname, position, gridposition, points, status, laps, gap_ms
           ))) AS contents
    FROM ${landed_results} GROUP BY ALL)
SELECT ${session}, delivery, valid_from, lead(valid_from) OVER w AS valid_to, cars,
       contents IS NOT DISTINCT FROM lag(contents) OVER w AS same_as_previous
FROM versions v
WHERE NOT EXISTS (
    SELECT 1 FROM versions h
    WHERE h.series_id = v.series_id AND h.season = v.season AND h.roundnumber = v.roundnumber
      AND h.mode_code = v.mode_code AND h.delivery > v.delivery AND h.valid_from <= v.valid_from)
WINDOW w AS (PARTITION BY ${session} ORDER BY valid_from)
