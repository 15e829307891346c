WITH available AS (SELECT * FROM ${newest_laps} WHERE season = (SELECT year(max(landed_at)) FROM raw_laps))
SELECT ${session}, delivery, count(*) AS lap_rows, count(DISTINCT driverid) AS drivers, max(lapnumber) AS last_lap,
       sum(lap_time_ms)::BIGINT AS total_lap_ms, event_date, event_name, event_location, event_country
FROM ${collected}
GROUP BY ALL
