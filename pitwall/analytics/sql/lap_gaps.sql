WITH gaps AS (
    SELECT ${session}, driverid, lapnumber, elapsed_ms - min(elapsed_ms) OVER w AS gap_to_leader_ms,
           elapsed_ms - lag(elapsed_ms) OVER w AS gap_ahead_ms, lag(driverid) OVER w AS driver_ahead,
           row_number() OVER w AS place
    FROM ${current_laps} WHERE elapsed_ms IS NOT NULL
    WINDOW w AS (PARTITION BY ${session}, lapnumber ORDER BY elapsed_ms, driverid))
SELECT * EXCLUDE (place),
       count(*) FILTER (place = 1) OVER (PARTITION BY ${session}, driverid ORDER BY lapnumber) AS laps_led
FROM gaps
