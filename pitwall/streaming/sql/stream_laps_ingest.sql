SELECT ${session}, delivery, count(*) AS lap_rows, count(DISTINCT driverid) AS drivers, max(lapnumber) AS last_lap,
       sum(lap_time_ms)::BIGINT AS total_lap_ms, event_date, event_name, event_location, event_country
FROM ${newest_laps}
GROUP BY ALL
