WITH races AS (SELECT * FROM ${entries} WHERE mode_code = 'R' AND driverid IS NOT NULL AND date IS NOT NULL),
history AS (
    SELECT s.driverid, s.date, h.date AS earlier, h.points, h.position, h.gridposition, h.status
    FROM (SELECT DISTINCT driverid, date FROM races) s LEFT JOIN races h ON h.driverid = s.driverid AND h.date < s.date
    QUALIFY row_number() OVER (PARTITION BY s.driverid, s.date
        ORDER BY h.date DESC, h.series_id DESC, h.season DESC, h.roundnumber DESC, h.drivernumber DESC) <= 5),
form AS (
    SELECT driverid, date, count(earlier) AS prior_races, sum(points) AS form_points, avg(position) AS form_position,
           avg(gridposition - position) AS form_gain, count(*) FILTER (status = 'Finished') AS form_finishes,
           (date::DATE - max(earlier)::DATE)::INT AS days_since_last
    FROM history GROUP BY driverid, date)
SELECT series_id, season, roundnumber, drivernumber, form.* EXCLUDE (date) FROM races JOIN form USING (driverid, date)
