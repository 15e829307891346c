WITH reported AS (
    SELECT ${session}, driverid, max(laps) AS laps_reported, true AS has_result
    FROM (SELECT * FROM raw_results QUALIFY delivery = max(delivery) OVER (PARTITION BY ${session})) r
    SEMI JOIN raw_laps USING (${session})
    WHERE driverid IS NOT NULL GROUP BY ALL),
timed AS (
    SELECT ${session}, driverid, count(DISTINCT lapnumber) AS counted, max(lapnumber) AS last_lap
    FROM ${current_laps} l SEMI JOIN raw_results USING (${session}) GROUP BY ALL)
SELECT ${session}, driverid, laps_reported, coalesce(counted, 0) AS laps_timed, last_lap,
       CASE WHEN has_result IS NULL THEN 'no_result' WHEN laps_reported IS NULL THEN 'unreported'
            WHEN laps_reported = laps_timed THEN 'match'
            WHEN laps_timed = 0 THEN 'no_timing' ELSE 'mismatch' END AS verdict
FROM reported FULL JOIN timed USING (${session}, driverid)
