WITH timing AS (
    SELECT lower(trim(location, ' ')) AS venue, upper(trim(compound, ' ')) AS compound,
           struct_pack(${session}, driverid, stint) AS run, tyrelife, lap_time_ms
    FROM ${current_laps} l JOIN session_schedule USING (${session})
    WHERE is_clean AND stint IS NOT NULL AND tyrelife IS NOT NULL AND compound IS NOT NULL AND location IS NOT NULL),
centred AS (
    SELECT *, tyrelife - avg(tyrelife) OVER w AS x, lap_time_ms - avg(lap_time_ms) OVER w AS y
    FROM timing WINDOW w AS (PARTITION BY run, compound))
SELECT venue, compound, count(*) AS laps, count(DISTINCT run) AS runs,
       sum(x * y) / nullif(sum(x * x), 0) AS wear_ms_per_lap
FROM centred
GROUP BY ALL
