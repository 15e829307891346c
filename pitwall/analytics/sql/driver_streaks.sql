WITH races AS (
    SELECT series_id, driverid, season, roundnumber, kind, bool_or(met IS TRUE) AS met
    FROM (SELECT *, unnest(['win', 'podium', 'points', 'finish']) AS kind,
                 unnest([position = 1, position <= 3, points >= 1, status = 'Finished']) AS met
          FROM ${entries} WHERE mode_code = 'R' AND driverid IS NOT NULL)
    GROUP BY ALL),
marked AS (
    SELECT *, count(*) FILTER (NOT met)
               OVER (PARTITION BY series_id, driverid, kind ORDER BY season, roundnumber) AS misses,
           count(*) FILTER (NOT met) OVER (PARTITION BY series_id, driverid, kind) AS all_misses
    FROM races),
runs AS (
    SELECT series_id, driverid, kind, count(*) AS longest,
           min(season) AS from_season, first(roundnumber ORDER BY season, roundnumber) AS from_round,
           max(season) AS to_season, last(roundnumber ORDER BY season, roundnumber) AS to_round, misses, all_misses
    FROM marked WHERE met GROUP BY ALL)
SELECT * EXCLUDE (misses, all_misses),
       max(if(misses = all_misses, longest, 0)) OVER (PARTITION BY series_id, driverid, kind) AS ongoing
FROM runs
QUALIFY row_number() OVER (PARTITION BY series_id, driverid, kind ORDER BY longest DESC, misses) = 1
