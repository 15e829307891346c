-- The stored results after the sessions of `offered` were merged into them.
(WITH taken AS (
    SELECT * FROM offered o WHERE NOT EXISTS (
        SELECT 1 FROM driver_results d
        WHERE d.series_id = o.series_id AND d.season = o.season AND d.roundnumber = o.roundnumber
          AND d.mode_code = o.mode_code AND d.delivery >= o.delivery))
 SELECT * FROM ${stored_results} d ANTI JOIN taken USING (${session})
 UNION ALL BY NAME
 SELECT * FROM taken)
