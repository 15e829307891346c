SELECT driverid, ${statistics} FROM ${newest_results} GROUP BY driverid
