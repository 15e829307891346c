WITH timing AS (
    SELECT *, if(lap_time_ms > 0 AND deleted IS NOT TRUE, lap_time_ms, NULL) AS valid_ms FROM raw_laps
    QUALIFY row_number() OVER (PARTITION BY ${session}, driverid, lapnumber ORDER BY delivery DESC) = 1)
SELECT ${session}, time_bucket(INTERVAL 5 MINUTES, lap_start) AS window_start, count(*) AS laps,
       count(DISTINCT driverid) AS cars, count(pit_in_ms) AS pit_entries, min(valid_ms) AS best_ms,
       avg(valid_ms) AS avg_ms
FROM timing
WHERE lap_start IS NOT NULL
GROUP BY ALL
