WITH timing AS (SELECT * FROM ${current_laps}),
slowed AS (
    SELECT *, lapnumber - row_number() OVER (PARTITION BY ${session} ORDER BY lapnumber) AS stretch
    FROM (SELECT DISTINCT ${session}, lapnumber FROM timing WHERE regexp_matches(trackstatus, '[4567]'))),
periods AS (
    SELECT ${session}, stretch, min(lapnumber) AS first_lap, max(lapnumber) AS last_lap,
           CASE WHEN bool_or(trackstatus LIKE '%5%') THEN 'red_flag'
               WHEN bool_or(trackstatus LIKE '%4%') THEN 'safety_car'
                ELSE 'virtual' END AS kind,
           count(DISTINCT driverid) AS cars, count(pit_in_ms) AS pit_entries
    FROM slowed JOIN timing USING (${session}, lapnumber) GROUP BY ALL)
SELECT * EXCLUDE (stretch) FROM periods
