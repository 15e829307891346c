WITH available AS (SELECT * FROM ${newest_results} WHERE season = (SELECT year(max(landed_at)) FROM raw_results)),
offered AS (SELECT * FROM ${collected})
SELECT * FROM ${merged}
