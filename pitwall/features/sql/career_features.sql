SELECT driverid, ${statistics} FROM ${stored_results} GROUP BY driverid ORDER BY driverid NULLS FIRST
