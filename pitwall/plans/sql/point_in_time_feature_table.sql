SELECT date_ref, driverid, ${statistics}
FROM ${snapshot_days} c JOIN ${stored_results} r ON r.date::DATE <= c.date_ref
GROUP BY date_ref, driverid
