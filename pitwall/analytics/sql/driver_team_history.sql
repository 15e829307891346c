WITH moves AS (
    SELECT *, teamid IS DISTINCT FROM lag(teamid)
               OVER (PARTITION BY series_id, driverid ORDER BY season, roundnumber) AS moved
    FROM ${first_cars}),
numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY series_id, driverid ORDER BY season, roundnumber)::INT AS spell
    FROM moves)
SELECT series_id, driverid, spell, teamid,
       min(season) AS from_season, first(roundnumber ORDER BY season, roundnumber) AS from_round,
       max(season) AS to_season, last(roundnumber ORDER BY season, roundnumber) AS to_round,
       count(*) AS races, spell = max(spell) OVER (PARTITION BY series_id, driverid) AS is_latest
FROM numbered
GROUP BY series_id, driverid, spell, teamid
