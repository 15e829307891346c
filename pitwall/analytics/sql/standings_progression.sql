WITH scoring AS (SELECT * FROM ${entries} WHERE mode_code IN ('R', 'S') AND driverid IS NOT NULL),
totals AS (
    SELECT series_id, season, r.roundnumber, driverid,
           round(coalesce(sum(s.points) FILTER (s.roundnumber = r.roundnumber), 0), 3) AS round_points,
           round(coalesce(sum(s.points), 0), 3) AS points
    FROM (SELECT DISTINCT series_id, season, roundnumber FROM scoring) r JOIN scoring s USING (series_id, season)
    WHERE s.roundnumber <= r.roundnumber GROUP BY ALL)
SELECT *, rank() OVER w::INT AS standing, max(points) OVER w - points AS gap_to_leader
FROM totals
WINDOW w AS (PARTITION BY series_id, season, roundnumber ORDER BY points DESC)
