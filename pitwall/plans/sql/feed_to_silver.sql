WITH available AS (SELECT * FROM ${newest_results} WHERE season BETWEEN 2021 AND 2025),
offered AS (SELECT * FROM ${collected}),
bronze AS (SELECT * FROM ${merged}),
careers AS (SELECT driverid, ${statistics} FROM bronze GROUP BY driverid)
SELECT (SELECT max(date::DATE) FROM bronze
        WHERE year BETWEEN 2001 AND year(make_timestamp(epoch_us(now())))) AS date_ref, *
FROM careers
WHERE date_ref IS NOT NULL
