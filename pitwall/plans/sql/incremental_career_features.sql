WITH offered AS (SELECT * FROM ${newest_results}),
bronze AS (SELECT * FROM ${merged}),
changed AS (SELECT ${session}, delivery FROM bronze EXCEPT SELECT ${session}, delivery FROM driver_results),
touched AS (
    SELECT driverid FROM bronze SEMI JOIN changed USING (${session})
    UNION
    SELECT driverid FROM driver_results SEMI JOIN changed USING (${session}))
SELECT driverid, ${statistics}
FROM bronze SEMI JOIN touched ON bronze.driverid IS NOT DISTINCT FROM touched.driverid
GROUP BY driverid
