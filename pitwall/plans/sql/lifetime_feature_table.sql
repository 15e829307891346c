SELECT unnest((SELECT list(date_ref) FROM ${snapshot_days})) AS date_ref, *
FROM (SELECT driverid, ${statistics} FROM ${stored_results} GROUP BY driverid)
