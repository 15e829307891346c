WITH races AS (
    SELECT *, date::DATE AS held FROM ${entries}
    WHERE mode_code = 'R' AND driverid IS NOT NULL AND date IS NOT NULL AND location IS NOT NULL)
SELECT series_id, season, roundnumber, drivernumber, driverid, location,
       count(*) OVER own AS driver_starts,
       count(*) FILTER (position = 1) OVER own AS driver_wins,
       avg(position) OVER own AS driver_avg_position,
       count(teamid) OVER team AS team_starts,
       count(teamid) FILTER (position = 1) OVER team AS team_wins,
       avg(position) FILTER (teamid IS NOT NULL) OVER team AS team_avg_position
FROM races
WINDOW own AS (PARTITION BY location, driverid ORDER BY held
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
       team AS (PARTITION BY location, teamid ORDER BY held
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
