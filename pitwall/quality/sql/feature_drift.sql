WITH seasons AS (SELECT season, driverid, ${statistics} FROM ${stored_results} GROUP BY season, driverid),
profile AS (
    SELECT feature, season, count(*) AS drivers, avg((value IS NULL)::INT) AS null_share,
           avg(value) AS mean, stddev_pop(value) AS stddev
    FROM seasons UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (season, driverid))))
    GROUP BY ALL)
SELECT p.*, if(b.stddev > 1e-9, (p.mean - b.mean) / b.stddev, NULL) AS mean_shift
FROM profile p LEFT JOIN profile b ON b.feature = p.feature AND b.season = p.season - 1
