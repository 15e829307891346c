WITH offered AS (SELECT * FROM ${newest_results}),
bronze AS (SELECT * FROM ${merged}),
changed AS (
    SELECT date FROM bronze ANTI JOIN driver_results USING (${session}, delivery)
    UNION ALL
    SELECT date FROM driver_results ANTI JOIN bronze USING (${session}, delivery)),
days AS (
    SELECT DISTINCT date::DATE AS date_ref FROM bronze
    WHERE date IS NOT NULL AND year BETWEEN 2001 AND year(make_timestamp(epoch_us(now()))))
SELECT date_ref, driverid, ${statistics},
       coalesce(date_ref >= (SELECT min(date)::DATE FROM changed), false) AS rewritten
FROM days c JOIN bronze r ON r.date::DATE <= c.date_ref
GROUP BY date_ref, driverid
