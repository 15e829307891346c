WITH ordered AS (
    SELECT *, lower(trim(location, ' ')) AS venue,
           row_number()
               OVER (ORDER BY lap_start, lap_time_ms, series_id, season, roundnumber, driverid, lapnumber) AS turn
    FROM ${current_laps} l JOIN session_schedule USING (${session})
    WHERE mode_code = 'R' AND is_valid AND lap_start IS NOT NULL AND location IS NOT NULL),
records AS (
    SELECT * FROM ordered
    QUALIFY (lap_time_ms < min(lap_time_ms) OVER (
        PARTITION BY venue ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE)
SELECT venue, row_number() OVER w::INT AS record_number, series_id, season, roundnumber, driverid, lapnumber, lap_start,
       lap_time_ms, lag(lap_time_ms) OVER w - lap_time_ms AS gain_ms
FROM records
WINDOW w AS (PARTITION BY venue ORDER BY turn)
