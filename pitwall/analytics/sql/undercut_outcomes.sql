WITH timing AS (SELECT * FROM ${current_laps}),
stops AS (SELECT ${session}, driverid, lapnumber AS stop_lap FROM timing WHERE pit_in_ms IS NOT NULL),
next_stops AS (
    SELECT ${session}, driverid, lapnumber, position, min(stop_lap) AS next_stop
    FROM timing JOIN stops USING (${session}, driverid) WHERE stop_lap > lapnumber GROUP BY ALL),
attempts AS (
    SELECT ${session}, d.driverid, d.next_stop AS stop_lap, r.driverid AS rival, r.next_stop AS rival_stop_lap
    FROM next_stops d JOIN next_stops r USING (${session}, lapnumber)
    WHERE d.next_stop = lapnumber + 1 AND r.position = d.position - 1 AND r.next_stop - d.next_stop BETWEEN 1 AND 3),
afterwards AS (SELECT ${session}, driverid, lapnumber - 1 AS rival_stop_lap, position FROM timing)
SELECT attempts.*, own.position < other.position AS succeeded
FROM attempts
LEFT JOIN afterwards own USING (${session}, driverid, rival_stop_lap)
LEFT JOIN (SELECT * RENAME (driverid AS rival) FROM afterwards) other USING (${session}, rival, rival_stop_lap)
