WITH cars AS (
    SELECT teamid, season, lower(trim(status, ' ')) AS state,
           if(state IN ('finished', 'lapped') OR state LIKE '+%', NULL, state) AS cause
    FROM ${entries} WHERE mode_code = 'R' AND teamid IS NOT NULL AND state <> ''),
levels AS (
    SELECT 'team_season' AS level, teamid, season, cause FROM cars
    UNION ALL SELECT 'team', teamid, NULL, cause FROM cars
    UNION ALL SELECT 'season', NULL, season, cause FROM cars
    UNION ALL SELECT 'all', NULL, NULL, cause FROM cars)
SELECT level, teamid, season, count(*) AS starts, count(cause) AS retirements, retirements / starts AS retirement_rate,
       first(cause ORDER BY times DESC, cause) AS top_cause
FROM (SELECT *, count(cause) OVER (PARTITION BY level, teamid, season, cause) AS times FROM levels)
GROUP BY level, teamid, season
