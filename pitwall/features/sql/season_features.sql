SELECT series_id, season, driverid, ${statistics} FROM ${stored_results} GROUP BY series_id, season, driverid
