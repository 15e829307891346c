WITH available AS (SELECT * FROM ${newest_laps} WHERE season BETWEEN 2021 AND 2025)
SELECT * FROM ${collected}
