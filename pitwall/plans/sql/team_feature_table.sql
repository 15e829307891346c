WITH raced AS (SELECT DISTINCT teamid, date::DATE AS date_ref FROM driver_results)
SELECT date_ref, teamid, ${statistics}
FROM raced JOIN ${stored_results} r USING (teamid)
WHERE r.date::DATE <= date_ref
GROUP BY date_ref, teamid
