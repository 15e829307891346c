WITH arrived AS (SELECT *, min(landed_at) OVER (PARTITION BY ${session}, delivery) AS valid_from FROM ${landed_results})
SELECT r.* EXCLUDE (landed_at, valid_from), s.session_name AS mode, year(s.session_date)::INT AS year,
       s.session_date AS date, s.official_event_name AS officialeventname, s.event_name AS eventname,
       s.country, s.location, valid_from
FROM arrived r JOIN session_schedule s USING (${session})
WHERE valid_from <= TIMESTAMP '2024-07-01'
QUALIFY delivery = max(delivery) OVER (PARTITION BY ${session})
