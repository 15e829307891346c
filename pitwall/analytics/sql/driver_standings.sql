WITH scoring AS (SELECT * FROM ${entries} WHERE mode_code IN ('R', 'S') AND driverid IS NOT NULL),
totals AS (
    SELECT series_id, season, driverid, round(coalesce(sum(points), 0), 3) AS points,
           count(*) FILTER (mode_code = 'R') AS races, count(*) FILTER (mode_code = 'R' AND position = 1) AS wins
    FROM scoring GROUP BY ALL),
finishes AS (
    SELECT series_id, season, driverid, position, count(*) AS times FROM scoring
    WHERE mode_code = 'R' AND position >= 1 GROUP BY ALL),
countbacks AS (
    SELECT series_id, season, driverid, list(coalesce(times, 0) ORDER BY position) AS countback
    FROM totals
    JOIN (SELECT DISTINCT series_id, season, position FROM finishes) p USING (series_id, season)
    LEFT JOIN finishes USING (series_id, season, driverid, position) GROUP BY ALL)
SELECT totals.*, rank() OVER (PARTITION BY series_id, season ORDER BY points DESC, countback DESC)::INT AS standing
FROM totals LEFT JOIN countbacks USING (series_id, season, driverid)
