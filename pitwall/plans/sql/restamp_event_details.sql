SELECT ${session}, field, count(*) AS rows_changed
FROM (
    SELECT ${session}, unnest([
        if(coalesce(s.session_name, d.mode) IS DISTINCT FROM d.mode, 'mode', NULL),
        if(coalesce(year(s.session_date), d.year) IS DISTINCT FROM d.year, 'year', NULL),
        if(coalesce(s.session_date, d.date) IS DISTINCT FROM d.date, 'date', NULL),
        if(coalesce(s.official_event_name, d.officialeventname) IS DISTINCT FROM d.officialeventname,
           'officialeventname', NULL),
        if(coalesce(s.event_name, d.eventname) IS DISTINCT FROM d.eventname, 'eventname', NULL),
        if(coalesce(s.country, d.country) IS DISTINCT FROM d.country, 'country', NULL),
        if(coalesce(s.location, d.location) IS DISTINCT FROM d.location, 'location', NULL)]) AS field
    FROM driver_results d JOIN session_schedule s USING (${session}))
WHERE field IS NOT NULL
GROUP BY ALL
