SELECT date_ref, driverid, ${statistics}
FROM ${snapshot_days} c JOIN ${stored_results} r ON r.date::DATE BETWEEN c.date_ref - 364 AND c.date_ref
GROUP BY date_ref, driverid
