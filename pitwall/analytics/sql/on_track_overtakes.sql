WITH timing AS (SELECT * FROM ${current_laps}),
moves AS (
    SELECT ${session}, driverid, lapnumber, position, was,
           (pit_in_ms IS NULL AND pit_out_ms IS NULL AND trackstatus = '1') IS TRUE AS racing
    FROM timing JOIN (SELECT ${session}, driverid, lapnumber + 1 AS lapnumber, position AS was FROM timing) p
        USING (${session}, driverid, lapnumber)),
swaps AS (
    SELECT ${session}, a.driverid, a.position < b.position AS gained, a.racing AND b.racing AS on_track
    FROM moves a JOIN moves b USING (${session}, lapnumber)
    WHERE sign(a.was - b.was) * sign(a.position - b.position) = -1)
SELECT ${session}, driverid,
       count(*) FILTER (gained AND on_track) AS passes_made,
       count(*) FILTER (NOT gained AND on_track) AS passes_suffered,
       count(*) FILTER (gained AND NOT on_track) AS other_gains,
       count(*) FILTER (NOT gained AND NOT on_track) AS other_losses
FROM (SELECT DISTINCT ${session}, driverid FROM timing) d LEFT JOIN swaps USING (${session}, driverid)
GROUP BY ALL
