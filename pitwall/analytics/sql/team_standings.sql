WITH scoring AS (
    SELECT *, mode_code = 'R' AND position = 1 AS won,
           bool_or(position = 2) OVER (PARTITION BY ${session}, teamid) AS has_second
    FROM ${entries} WHERE mode_code IN ('R', 'S') AND teamid IS NOT NULL),
totals AS (
    SELECT series_id, season, teamid, round(coalesce(sum(points), 0), 3) AS points, count(*) FILTER (won) AS wins,
           count(DISTINCT roundnumber) FILTER (won AND has_second) AS one_twos, count(DISTINCT driverid) AS drivers
    FROM scoring GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY series_id, season ORDER BY points DESC, wins DESC)::INT AS standing
    FROM totals)
SELECT r.*, p.standing - r.standing AS places_gained
FROM ranked r LEFT JOIN ranked p ON p.series_id = r.series_id AND p.teamid = r.teamid AND p.season = r.season - 1
