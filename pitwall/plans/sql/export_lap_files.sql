WITH available AS (SELECT * FROM ${newest_laps} WHERE season BETWEEN 2021 AND 2025)
SELECT printf('bronze/%d/laps/%d_%02d_%s.parquet', ${session}) AS object_key,
       ${session}, delivery, count(*) AS file_rows, NULL::VARCHAR AS error
FROM ${collected}
GROUP BY ALL
