WITH races AS (
    SELECT *, min(season) OVER (PARTITION BY driverid) AS debut_season
    FROM ${entries} WHERE mode_code = 'R' AND driverid IS NOT NULL),
cohorts AS (SELECT debut_season, count(DISTINCT driverid) AS cohort_size FROM races GROUP BY ALL),
steps AS (
    SELECT *, unnest(generate_series(debut_season, (SELECT max(season) FROM races)))::INT AS season FROM cohorts)
SELECT debut_season, season - debut_season AS seasons_since, cohort_size, count(DISTINCT driverid) AS active_drivers,
       count(DISTINCT driverid) FILTER (points >= 1) AS scoring_drivers, active_drivers / cohort_size AS retention
FROM steps LEFT JOIN races USING (debut_season, season)
GROUP BY debut_season, season, cohort_size
