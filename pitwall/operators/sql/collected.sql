-- The races and sprints of `available` in rounds up to which no race is missing.
(SELECT * FROM available a
 WHERE mode_code IN ('R', 'S') AND roundnumber BETWEEN 1 AND 29 AND roundnumber = (
    SELECT count(DISTINCT r.roundnumber) FROM (SELECT DISTINCT ${session} FROM available) r
    WHERE r.series_id = a.series_id AND r.season = a.season AND r.mode_code = 'R'
      AND r.roundnumber BETWEEN 1 AND a.roundnumber))
