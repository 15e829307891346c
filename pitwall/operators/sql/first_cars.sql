(SELECT * FROM ${entries}
 WHERE mode_code = 'R' AND driverid IS NOT NULL AND teamid IS NOT NULL
 QUALIFY drivernumber = min(drivernumber) OVER (PARTITION BY ${session}, driverid))
