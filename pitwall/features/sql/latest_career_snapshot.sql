SELECT (SELECT max(date_ref) FROM ${snapshot_days}) AS date_ref, driverid, ${statistics}
FROM ${stored_results}
GROUP BY driverid
ORDER BY driverid NULLS FIRST
