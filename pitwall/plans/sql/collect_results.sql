WITH available AS (SELECT * FROM ${newest_results} WHERE season BETWEEN 2021 AND 2025)
SELECT * FROM ${collected}
