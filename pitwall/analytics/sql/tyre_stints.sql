WITH filled AS (
    SELECT ${session}, driverid, lapnumber, lap_time_ms, is_clean,
           coalesce(last_value(stint IGNORE NULLS)
               OVER (PARTITION BY ${session}, driverid ORDER BY lapnumber), 1) AS stint,
           nullif(nullif(nullif(upper(trim(compound, ' ')), ''), 'NAN'), 'UNKNOWN') AS tyre
    FROM ${current_laps})
SELECT ${session}, driverid, stint, min(lapnumber) AS first_lap, max(lapnumber) AS last_lap, count(*) AS laps,
       first(tyre ORDER BY times DESC, tyre) AS compound,
       count(*) FILTER (is_clean) AS clean_laps, avg(lap_time_ms) FILTER (is_clean) AS avg_clean_ms
FROM (SELECT *, count(tyre) OVER (PARTITION BY ${session}, driverid, stint, tyre) AS times FROM filled)
GROUP BY ALL
