-- The highest delivery of each scheduled session, in the shape of bronze.
(SELECT r.* EXCLUDE (landed_at), s.session_name AS mode, year(s.session_date)::INT AS year, s.session_date AS date,
        s.official_event_name AS officialeventname, s.event_name AS eventname, s.country, s.location
 FROM ${landed_results} r JOIN session_schedule s USING (${session})
 QUALIFY delivery = max(delivery) OVER (PARTITION BY ${session}))
