(WITH listed_years AS (
    SELECT DISTINCT * FROM (SELECT request_id, series_id, unnest(years) AS season FROM collect_requests)
    WHERE season IS NOT NULL),
 seasons AS (
    SELECT * FROM listed_years
    UNION ALL
    SELECT request_id, series_id, unnest(generate_series(start_year, stop_year))::INT
    FROM collect_requests ANTI JOIN listed_years USING (request_id) WHERE start_year <> 0 AND stop_year <> 0),
 listed_modes AS (
    SELECT request_id, mode_code, min(place) AS place
    FROM (SELECT request_id, unnest(modes) AS mode_code, generate_subscripts(modes, 1) AS place FROM collect_requests)
    WHERE mode_code IS NOT NULL GROUP BY ALL),
 all_modes AS (
    SELECT * FROM listed_modes
    UNION ALL
    SELECT request_id, unnest(['R', 'S']), unnest([1, 2])
    FROM collect_requests ANTI JOIN listed_modes USING (request_id))
 SELECT request_id, ${session},
        row_number() OVER (PARTITION BY request_id, season ORDER BY roundnumber, place)::INT AS slot
 FROM (SELECT *, unnest(generate_series(1, 29))::INT AS roundnumber FROM seasons) JOIN all_modes USING (request_id))
