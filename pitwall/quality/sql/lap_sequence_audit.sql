WITH timing AS (
    SELECT *, count(*) AS copies
    FROM (SELECT * FROM raw_laps QUALIFY delivery = max(delivery) OVER (PARTITION BY ${session})) GROUP BY ALL),
clocked AS (
    SELECT *, lag(elapsed_ms) OVER (PARTITION BY ${session}, driverid, elapsed_ms IS NULL ORDER BY lapnumber) AS clock
    FROM timing)
SELECT ${session}, driverid, count(*) AS laps, max(lapnumber) AS last_lap,
       (sum(copies) - count(*))::BIGINT AS repeated_rows,
       greatest(max(lapnumber), 0) - count(*) FILTER (lapnumber >= 1) AS missing_laps,
       count(*) FILTER (lap_time_ms IS NULL OR lap_time_ms <= 0) AS untimed_laps,
       count(*) FILTER (lap_time_ms > 0 AND sector1_ms + sector2_ms + sector3_ms <> lap_time_ms) AS sector_mismatches,
       count(*) FILTER (elapsed_ms <= clock) AS clock_reversals
FROM clocked
GROUP BY ALL
