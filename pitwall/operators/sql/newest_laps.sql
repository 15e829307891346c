-- The highest delivery of each scheduled session, in the shape of bronze.
(SELECT l.* EXCLUDE (landed_at) REPLACE (if(isnan(l.speed_kph), NULL, l.speed_kph) AS speed_kph),
        s.event_date, s.event_name, s.location AS event_location, s.country AS event_country
 FROM raw_laps l JOIN session_schedule s USING (${session})
 QUALIFY delivery = max(delivery) OVER (PARTITION BY ${session}))
